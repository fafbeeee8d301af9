SELECT row_number() OVER (ORDER BY statement_no, line_no) AS row_no, *
FROM line_report
WHERE statement_no IN (SELECT statement_no FROM distinct_requests WHERE served_mode = 'details')
