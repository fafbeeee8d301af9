SELECT statement_no, debit_total, credit_total, line_count
FROM statement_totals
