WITH active AS (
    SELECT account_no, currency, op_date AS balance_date, count(*) AS line_count,
           sum(amount) AS net_amount,
           last(balance_after ORDER BY date_to, statement_no, line_no) AS balance
    FROM account_lines
    GROUP BY ALL
), calendar AS (
    SELECT account_no, currency,
           unnest(generate_series(min(balance_date), max(balance_date), INTERVAL 1 DAY))::DATE
               AS balance_date
    FROM active
    GROUP BY account_no, currency
)
SELECT account_no, currency, balance_date, coalesce(line_count, 0) AS line_count,
       coalesce(net_amount, 0) AS net_amount,
       last_value(balance IGNORE NULLS)
           OVER (PARTITION BY account_no, currency ORDER BY balance_date) AS balance
FROM calendar
LEFT JOIN active USING (account_no, currency, balance_date)
