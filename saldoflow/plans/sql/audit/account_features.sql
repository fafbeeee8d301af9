-- What segment_accounts returns, without the segments.
SELECT account_no, ln(count(*)) AS log_lines, avg((amount < 0)::INTEGER) AS debit_share,
       avg(ln(1 + abs(amount))) AS mean_log_size
FROM account_lines
WHERE amount <> 0
GROUP BY ALL
