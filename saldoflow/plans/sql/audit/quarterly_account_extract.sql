SELECT account_no, currency, date_trunc('quarter', s.date_to)::DATE AS quarter_start,
       count(*) AS statement_count, min(s.date_from) AS date_from, max(s.date_to) AS date_to,
       first(opening_balance ORDER BY s.date_to, statement_no) AS opening_balance,
       last(closing_balance ORDER BY s.date_to, statement_no) AS closing_balance,
       sum(line_count)::BIGINT AS line_count,
       sum(debit_total) AS debit_total, sum(credit_total) AS credit_total
FROM statement_totals s
GROUP BY ALL
