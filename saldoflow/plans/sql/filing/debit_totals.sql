SELECT statement_no, debit_total
FROM statement_totals
