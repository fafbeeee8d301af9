-- Each distinct amount text with its value, null if unreadable.
WITH texts AS (
    SELECT DISTINCT raw_text, replace(raw_text, ' ', '') AS bare
    FROM staged_cells
    WHERE column_name IN ('opening_balance', 'closing_balance', 'amount', 'balance_after')
), dotted AS (
    SELECT raw_text,
           replace(CASE WHEN bare LIKE '%,%.%' THEN replace(bare, ',', '')
                        WHEN bare LIKE '%.%,%' THEN replace(bare, '.', '')
                        ELSE bare END, ',', '.') AS plain
    FROM texts
)
SELECT raw_text,
       CASE WHEN regexp_full_match(plain, '[+-]?[0-9]*\.?[0-9]*') AND regexp_matches(plain, '[0-9]')
            THEN TRY_CAST(plain AS DECIMAL(19, 4)) END AS value
FROM dotted
