SELECT row_number() OVER (ORDER BY statement_no) AS row_no, *
FROM header_report
