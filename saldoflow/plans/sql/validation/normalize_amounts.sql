SELECT column_name AS source_column, raw_text, value AS amount,
       value IS NOT NULL AS readable, count(*) AS occurrences
FROM staged_cells
JOIN amount_texts USING (raw_text)
WHERE column_name IN ('opening_balance', 'closing_balance', 'amount', 'balance_after')
GROUP BY ALL
