-- What export_documents returns, without the paths.
SELECT statement_no, tax_id, account_no, count(line_no) AS line_elements,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       round(coalesce(sum(amount) FILTER (amount < 0), 0), 2)::VARCHAR AS debit_total,
       round(coalesce(sum(amount) FILTER (amount > 0), 0), 2)::VARCHAR AS credit_total
FROM owned_statements
LEFT JOIN ledger_lines USING (statement_no)
WHERE statement_no IN (SELECT statement_no FROM distinct_requests WHERE served_mode = 'xml')
GROUP BY ALL
