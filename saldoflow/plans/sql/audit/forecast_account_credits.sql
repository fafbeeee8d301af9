WITH receipts AS (
    SELECT account_no, currency, date_trunc('month', op_date)::DATE AS month,
           sum(greatest(amount, 0)) AS received
    FROM account_lines
    GROUP BY ALL
), calendar AS (
    SELECT account_no, currency, (max(month) + INTERVAL 1 MONTH)::DATE AS forecast_month,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM receipts
    GROUP BY account_no, currency
), series AS (
    SELECT *, datediff('month', forecast_month, month) AS x, coalesce(received, 0) AS y
    FROM calendar
    LEFT JOIN receipts USING (account_no, currency, month)
)
SELECT account_no, currency, count(*)::INTEGER AS month_count,
       if(abs(regr_slope(y, x)) < 1e-6, 0, regr_slope(y, x)) AS slope, forecast_month,
       if(abs(regr_intercept(y, x)) < 1e-6, 0, regr_intercept(y, x)) AS forecast
FROM series
GROUP BY account_no, currency, forecast_month
HAVING count(*) >= 3
