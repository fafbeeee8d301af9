-- What log_validation_errors returns, without the event ids and the wording.
SELECT delivery_id, rule_no, stage, received_at AS logged_at, user_name, host_name, subject
FROM rule_violations
JOIN list_broken_rules USING (delivery_id, rule_no)
JOIN deliveries USING (delivery_id)
WHERE is_first
