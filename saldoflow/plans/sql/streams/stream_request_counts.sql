SELECT date_trunc('hour', requested_at) AS hour_start, served_mode, count(*) AS request_count,
       count(*) FILTER (account_no IS NULL) AS unknown_count
FROM distinct_requests
LEFT JOIN ledger_statements USING (statement_no)
GROUP BY ALL
