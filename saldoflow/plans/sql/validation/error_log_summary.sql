WITH logged AS (
    SELECT *, date_trunc('month', logged_at)::DATE AS log_month,
           count(detail) OVER (PARTITION BY log_month, message, detail) AS frequency
    FROM error_events
    LEFT JOIN error_details USING (event_id)
)
SELECT log_month, message,
       count(DISTINCT event_id) AS event_count, count(DISTINCT host_name) AS host_count,
       count(detail) AS detail_count, count(DISTINCT detail) AS distinct_details,
       first(detail ORDER BY frequency DESC, detail) AS top_detail,
       max(logged_at) AS last_logged_at
FROM logged
GROUP BY ALL
