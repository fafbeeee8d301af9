-- Each distinct line number text with its value, null if unreadable.
SELECT DISTINCT line_no AS raw_text,
       CASE WHEN regexp_full_match(line_no, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(line_no AS INTEGER)::BIGINT END AS value
FROM folded_lines
