-- Each distinct date text with its notation and its date, null if unreadable.
WITH texts AS (
    SELECT DISTINCT raw_text, translate(raw_text, '-/_ ', '....') AS dotted
    FROM staged_cells
    WHERE column_name IN ('created_date', 'date_from', 'date_to', 'op_date')
), parsed AS (
    SELECT raw_text,
           CASE WHEN regexp_full_match(dotted, '[0-9]{8}') THEN 'compact'
                WHEN regexp_full_match(dotted, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}') THEN 'year_first'
                WHEN regexp_full_match(dotted, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN 'day_first'
           END AS notation,
           CASE notation WHEN 'compact' THEN try_strptime(dotted, '%Y%m%d')
                         WHEN 'year_first' THEN try_strptime(dotted, '%Y.%m.%d')
                         WHEN 'day_first' THEN try_strptime(dotted, '%d.%m.%Y')
           END::DATE AS day
    FROM texts
)
SELECT raw_text, notation,
       CASE WHEN year(day) BETWEEN 1753 AND if(notation = 'day_first', 9999, 3999)
            THEN day END AS value
FROM parsed
