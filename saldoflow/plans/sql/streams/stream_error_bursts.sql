WITH marked AS (
    SELECT *, logged_at > lag(logged_at) OVER (PARTITION BY host_name ORDER BY logged_at)
                          + INTERVAL 30 MINUTE AS starts_burst
    FROM error_events
), numbered AS (
    SELECT *, count(*) FILTER (starts_burst)
                  OVER (PARTITION BY host_name ORDER BY logged_at) AS burst
    FROM marked
)
SELECT host_name, min(logged_at) AS started_at, max(logged_at) AS ended_at,
       count(*) AS event_count, count(DISTINCT message) AS message_count
FROM numbered
GROUP BY host_name, burst
