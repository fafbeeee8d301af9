WITH monthly AS (SELECT *, strftime(op_date, '%Y-%m') AS month FROM owned_lines)
SELECT currency,
       CASE grouping(m.entity_id, month) WHEN 0 THEN 'entity_month' WHEN 1 THEN 'entity'
                                         WHEN 2 THEN 'month' ELSE 'total' END AS level,
       coalesce(m.entity_id, '*') AS entity_id, coalesce(month, '*') AS op_month,
       count(*) AS line_count, count(DISTINCT account_no) AS account_count,
       coalesce(sum(amount) FILTER (amount < 0), 0) AS debit_total,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS credit_total
FROM monthly m
GROUP BY currency, CUBE (m.entity_id, month)
