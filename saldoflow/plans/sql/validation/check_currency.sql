SELECT delivery_id, currency, count(*) AS header_count
FROM folded_headers
ANTI JOIN currencies ON currency = upper(rtrim(code, ' '))
GROUP BY ALL
