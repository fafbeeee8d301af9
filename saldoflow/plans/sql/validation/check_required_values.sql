SELECT delivery_id, statement_no, column_name, raw_text,
       if(trim(raw_text, ' ') = '', 'missing', 'unreadable') AS reason, count(*) AS occurrences
FROM staged_cells
LEFT JOIN line_no_texts n USING (raw_text)
LEFT JOIN date_texts d USING (raw_text)
LEFT JOIN amount_texts a USING (raw_text)
WHERE CASE WHEN column_name = 'line_no' THEN n.value IS NULL
           WHEN column_name LIKE '%date%' THEN d.value IS NULL
           ELSE a.value IS NULL END
GROUP BY ALL
