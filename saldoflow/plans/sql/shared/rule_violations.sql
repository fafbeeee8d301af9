-- One row for each thing that any of the ten rules counts.
SELECT delivery_id, 1 AS rule_no, '' AS subject FROM check_not_empty
UNION ALL SELECT delivery_id, 2, statement_no FROM check_unique_statement
UNION ALL SELECT delivery_id, 3, statement_no FROM check_period_order
UNION ALL SELECT delivery_id, 4, statement_no FROM check_created_date
UNION ALL SELECT delivery_id, 5, statement_no FROM check_no_future_dates
UNION ALL SELECT delivery_id, 6, currency FROM check_currency
UNION ALL SELECT delivery_id, 7, account_no FROM check_account
UNION ALL SELECT delivery_id, 8, statement_no FROM check_header_has_lines
UNION ALL SELECT delivery_id, 9, statement_no FROM check_line_has_header
UNION ALL SELECT delivery_id, 10, statement_no FROM check_line_in_period
