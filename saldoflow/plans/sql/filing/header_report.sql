SELECT statement_no, account_no,
       round(opening_balance, 2)::VARCHAR AS opening_balance,
       round(closing_balance, 2)::VARCHAR AS closing_balance,
       currency, created_date::VARCHAR AS created_date,
       date_from::VARCHAR AS date_from, date_to::VARCHAR AS date_to,
       round(debit_total, 2)::VARCHAR AS debit_total,
       round(credit_total, 2)::VARCHAR AS credit_total, line_count
FROM statement_totals
SEMI JOIN owned_statements USING (statement_no)
