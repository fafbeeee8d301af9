SELECT statement_no, account_no, opening_balance, closing_balance, currency,
       created_date, date_from, date_to
FROM ledger_statements
SEMI JOIN distinct_requests USING (statement_no)
