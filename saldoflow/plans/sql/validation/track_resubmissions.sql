WITH tries AS (
    SELECT statement_no, delivery_id, received_at, failed_rule,
           row_number() OVER (PARTITION BY statement_no ORDER BY received_at, delivery_id) AS turn
    FROM (SELECT DISTINCT delivery_id, statement_no FROM folded_headers)
    JOIN deliveries USING (delivery_id)
    JOIN validate_deliveries USING (delivery_id)
), marked AS (
    SELECT *,
           min(turn) FILTER (failed_rule IS NOT NULL) OVER (PARTITION BY statement_no) AS first_bad,
           failed_rule IS NULL AND turn > first_bad AS is_recovery
    FROM tries
)
SELECT statement_no, count(*) AS attempts, count(failed_rule) AS rejected_attempts,
       min(received_at) FILTER (turn = first_bad) AS first_rejected_at,
       min(failed_rule) FILTER (turn = first_bad) AS first_failed_rule,
       arg_min(delivery_id, turn) FILTER (is_recovery) AS accepted_delivery_id,
       arg_min(received_at, turn) FILTER (is_recovery) AS accepted_at
FROM marked
WHERE first_bad IS NOT NULL
GROUP BY ALL
