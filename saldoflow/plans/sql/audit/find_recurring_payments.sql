WITH debits AS (
    SELECT account_no, currency, name_key, amount, date_trunc('month', op_date)::DATE AS paid_in,
           year(op_date) * 12 + month(op_date)
           - dense_rank() OVER (PARTITION BY account_no, currency, name_key, amount
                                ORDER BY paid_in) AS series
    FROM account_lines
    WHERE amount < 0 AND name_key IS NOT NULL
), runs AS (
    SELECT account_no, currency, name_key, amount, min(paid_in) AS first_month,
           max(paid_in) AS last_month, count(DISTINCT paid_in)::INTEGER AS month_count,
           count(*) AS line_count, sum(amount) AS total_paid
    FROM debits
    GROUP BY account_no, currency, name_key, amount, series
    HAVING month_count >= 3
)
SELECT *, EXISTS (SELECT 1 FROM account_lines l
                  WHERE l.account_no = r.account_no AND l.currency = r.currency
                    AND l.op_date >= r.last_month + INTERVAL 2 MONTH) AS lapsed
FROM runs r
