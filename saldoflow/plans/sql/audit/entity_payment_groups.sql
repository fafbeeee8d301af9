WITH RECURSIVE links AS (
    SELECT payer AS one, payee AS other FROM entity_payments
    UNION SELECT payee, payer FROM entity_payments
), reach AS (
    SELECT entity_id AS origin, entity_id FROM entities
    UNION
    SELECT origin, other FROM reach JOIN links ON one = entity_id WHERE origin < other
)
SELECT entity_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY entity_id
