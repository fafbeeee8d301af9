SELECT statement_no, credit_total
FROM statement_totals
