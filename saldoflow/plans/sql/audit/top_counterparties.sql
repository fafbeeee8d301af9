WITH turnovers AS (
    SELECT entity_id, currency, name_key, sum(abs(amount)) AS turnover,
           sum(amount) AS net_amount, count(*) AS line_count
    FROM owned_lines
    WHERE name_key IS NOT NULL
    GROUP BY ALL
)
SELECT entity_id, currency,
       row_number() OVER (PARTITION BY entity_id, currency
                          ORDER BY turnover DESC, name_key)::INTEGER AS place,
       name_key, turnover, net_amount, line_count
FROM turnovers
QUALIFY place <= 10
