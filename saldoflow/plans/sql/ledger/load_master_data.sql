WITH counts AS (
    SELECT 'entities' AS table_name, count(*) AS offered, count(*) AS stored FROM entities
    UNION ALL
    SELECT 'accounts', count(*), count(entity_name)
    FROM accounts LEFT JOIN entities USING (entity_id)
    UNION ALL
    SELECT 'currencies', count(*), count(*) FROM currencies
)
SELECT 1 AS run_no, table_name, offered AS offered_rows, stored AS inserted_rows,
       stored AS stored_rows
FROM counts
UNION ALL
SELECT 2, table_name, offered, 0, stored FROM counts
