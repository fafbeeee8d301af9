SELECT statement_no, line_count
FROM statement_totals
