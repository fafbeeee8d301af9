WITH staged_keys AS (
    SELECT delivery_id, 'statements' AS table_name, h.statement_no AS key_value,
           count(*) AS occurrences, count(s.statement_no) > 0 AS already_stored
    FROM folded_headers h
    LEFT JOIN ledger_statements s ON s.statement_no = h.statement_no
    GROUP BY ALL
    UNION ALL
    SELECT delivery_id, 'lines', l.statement_no || '#' || l.number,
           count(*), count(s.statement_no) > 0
    FROM parsed_lines l
    LEFT JOIN ledger_lines s ON s.statement_no = l.statement_no AND s.line_no = l.number
    WHERE l.number IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM staged_keys WHERE occurrences > 1 OR already_stored
