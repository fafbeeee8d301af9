WITH line_dates AS (
    SELECT delivery_id, statement_no, op_date, day, count(*) AS line_count
    FROM parsed_lines
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT delivery_id, statement_no, op_date, line_count,
       EXISTS (SELECT 1 FROM parsed_headers h
               WHERE h.delivery_id = l.delivery_id AND h.statement_no = l.statement_no
                 AND (h.starts <= l.day) IS NOT FALSE
                 AND (l.day <= h.ends) IS NOT FALSE) AS passes_inclusive
FROM line_dates l
WHERE NOT EXISTS (SELECT 1 FROM parsed_headers h
                  WHERE h.delivery_id = l.delivery_id AND h.statement_no = l.statement_no
                    AND (h.starts < l.day) IS NOT FALSE AND (l.day < h.ends) IS NOT FALSE)
