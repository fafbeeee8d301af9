SELECT delivery_id, rule_no, if(rule_no <= 7, 'headers', 'lines') AS stage,
       count(*) AS detail_count,
       rule_no = min(rule_no) OVER (PARTITION BY delivery_id) AS is_first
FROM rule_violations
SEMI JOIN deliveries USING (delivery_id)
GROUP BY delivery_id, rule_no
