SELECT delivery_id, account_no, count(*) AS header_count
FROM folded_headers
ANTI JOIN accounts USING (account_no)
GROUP BY ALL
