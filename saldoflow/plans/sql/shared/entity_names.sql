-- Each entity's name key, and whether no other entity has it.
WITH keyed AS (
    SELECT entity_id,
           nullif(lower(trim(regexp_replace(entity_name, ' +', ' ', 'g'), ' ')), '') AS name_key
    FROM entities
)
SELECT *, count(*) OVER (PARTITION BY name_key) = 1 AS is_sole
FROM keyed
