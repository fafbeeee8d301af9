WITH orphans AS (
    SELECT 'account_entity' AS relation, entity_id AS missing_key
    FROM accounts ANTI JOIN entities USING (entity_id)
    UNION ALL
    SELECT 'statement_account', account_no
    FROM ledger_statements ANTI JOIN accounts USING (account_no)
    UNION ALL
    SELECT 'line_statement', statement_no
    FROM ledger_lines ANTI JOIN ledger_statements USING (statement_no)
    UNION ALL
    SELECT 'detail_event', event_id::VARCHAR
    FROM error_details ANTI JOIN error_events USING (event_id)
    UNION ALL
    SELECT 'staged_header_account', account_no
    FROM folded_headers ANTI JOIN accounts USING (account_no)
    UNION ALL
    SELECT 'staged_line_statement', statement_no
    FROM check_line_has_header ANTI JOIN ledger_statements USING (statement_no)
)
SELECT relation, missing_key, count(*) AS child_rows FROM orphans GROUP BY ALL
