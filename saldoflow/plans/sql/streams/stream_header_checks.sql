SELECT delivery_id, statement_no, entity_id,
       CASE WHEN ends < starts THEN 3
            WHEN starts > created AND ends > created THEN 4
            WHEN greatest(created, starts, ends) >= received_at::DATE THEN 5
            WHEN unlisted.header_count IS NOT NULL THEN 6
            WHEN entity_id IS NULL THEN 7 END AS failed_rule,
       if(failed_rule IS NULL, 'passed', 'quarantine') AS route
FROM parsed_headers
LEFT JOIN deliveries USING (delivery_id)
LEFT JOIN accounts USING (account_no)
LEFT JOIN check_currency unlisted USING (delivery_id, currency)
