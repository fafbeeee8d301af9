SELECT delivery_id, statement_no, count(*) AS line_count,
       count(*) - count(amount) AS unreadable_amounts,
       coalesce(sum(amount) FILTER (amount < 0), 0) AS debit_total,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS credit_total
FROM type_lines
GROUP BY ALL
