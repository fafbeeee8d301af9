SELECT statement_no, account_no, currency,
       lag(statement_no) OVER in_order AS previous_statement_no,
       (date_from - lag(date_to) OVER in_order - 1)::INTEGER AS gap_days,
       opening_balance - lag(closing_balance) OVER in_order AS balance_jump
FROM ledger_statements
WINDOW in_order AS (PARTITION BY account_no, currency ORDER BY date_from, date_to, statement_no)
QUALIFY gap_days <> 0 OR balance_jump <> 0
