SELECT column_name AS source_column, raw_text, value AS parsed_date,
       if(value IS NULL, 'unreadable', notation) AS notation, count(*) AS occurrences
FROM staged_cells
JOIN date_texts USING (raw_text)
WHERE column_name IN ('created_date', 'date_from', 'date_to', 'op_date')
GROUP BY ALL
