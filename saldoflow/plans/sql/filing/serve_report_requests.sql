SELECT request_id, statement_no, served_mode, entity_id IS NOT NULL AS found, entity_id,
       CASE WHEN entity_id IS NULL THEN 0 WHEN served_mode = 'details' THEN line_count
            ELSE 1 END AS result_rows
FROM distinct_requests
LEFT JOIN owned_statements USING (statement_no)
LEFT JOIN control_totals USING (statement_no)
