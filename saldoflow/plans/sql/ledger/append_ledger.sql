SELECT statement_no, account_no, opening_balance, closing_balance, currency,
       created_date, date_from, date_to, false AS appended, line_count, net_amount
FROM statement_totals
UNION ALL
SELECT statement_no, account_no, opening_balance, closing_balance, currency,
       created_date, date_from, date_to, true, line_count, net_amount
FROM statement_outcomes
WHERE outcome = 'promoted'
