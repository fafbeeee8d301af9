WITH flags AS (
    SELECT delivery_id, 3 AS rule_no, date_to < date_from AS as_text,
           (ends < starts) IS TRUE AS as_dates
    FROM parsed_headers
    UNION ALL
    SELECT delivery_id, 4, date_from > created_date AND date_to > created_date,
           (starts > created AND ends > created) IS TRUE
    FROM parsed_headers
    UNION ALL
    SELECT delivery_id, 10,
           NOT EXISTS (SELECT 1 FROM folded_headers h
                       WHERE h.delivery_id = l.delivery_id AND h.statement_no = l.statement_no
                         AND h.date_from < l.op_date AND l.op_date < h.date_to),
           failing.line_count IS NOT NULL
    FROM folded_lines l
    LEFT JOIN check_line_in_period failing USING (delivery_id, statement_no, op_date)
)
SELECT delivery_id, rule_no,
       count(*) FILTER (NOT as_dates) AS text_only,
       count(*) FILTER (NOT as_text) AS typed_only,
       count(*) FILTER (as_text AND as_dates) AS both_modes
FROM flags
WHERE as_text OR as_dates
GROUP BY ALL
