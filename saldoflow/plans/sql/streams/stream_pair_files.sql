SELECT delivery_id,
       max(arrived_at) FILTER (file_kind = 'headers') AS headers_at,
       max(arrived_at) FILTER (file_kind = 'lines') AS lines_at,
       CASE WHEN headers_at IS NULL THEN 'no_headers'
            WHEN lines_at IS NULL THEN 'no_lines'
            WHEN abs(epoch_us(headers_at) - epoch_us(lines_at)) <= 3600e6 THEN 'on_time'
            ELSE 'late' END AS status
FROM inbox_files
WHERE file_kind IN ('headers', 'lines')
GROUP BY delivery_id
