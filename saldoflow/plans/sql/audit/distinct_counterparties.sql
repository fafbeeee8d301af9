-- The exact numbers that approx_distinct_counterparties estimates.
SELECT entity_id, year(op_date) AS op_year, count(*) AS line_count,
       count(DISTINCT name_key) AS counterparties
FROM owned_lines
WHERE name_key IS NOT NULL
GROUP BY ALL
