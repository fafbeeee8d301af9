WITH sized AS (
    SELECT *, amount < 0 AS is_debit, abs(amount) AS size FROM account_lines WHERE amount <> 0
), medians AS (
    SELECT account_no, currency, is_debit,
           list_sort(list(size))[(count(*) + 1) // 2] AS median_size
    FROM sized
    GROUP BY ALL
    HAVING count(*) >= 20
), spreads AS (
    SELECT account_no, currency, is_debit, median_size,
           list_sort(list(abs(size - median_size)))[(count(*) + 1) // 2] AS median_deviation
    FROM sized
    JOIN medians USING (account_no, currency, is_debit)
    GROUP BY ALL
)
SELECT statement_no, line_no, account_no, amount, median_size, median_deviation
FROM sized
JOIN spreads USING (account_no, currency, is_debit)
WHERE size - median_size > 50 * median_deviation
