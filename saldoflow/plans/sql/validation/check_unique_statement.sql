SELECT delivery_id, statement_no, count(*) AS header_count
FROM folded_headers
GROUP BY ALL
HAVING count(*) > 1
