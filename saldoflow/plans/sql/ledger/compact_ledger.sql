WITH versions AS (
    SELECT * FROM statement_totals
    UNION ALL BY NAME
    SELECT * FROM statement_outcomes
    WHERE outcome IN ('promoted', 'resent', 'already_stored')
    QUALIFY row_number() OVER (PARTITION BY statement_no, date_trunc('month', received_at)
                               ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT statement_no, account_no, opening_balance, closing_balance, currency, created_date,
       date_from, date_to, line_count, net_amount,
       count(*) OVER number - 1 AS dropped_headers,
       (sum(line_count) OVER number - line_count)::BIGINT AS dropped_lines,
       1::BIGINT AS stored_headers, line_count AS stored_lines
FROM versions
WINDOW number AS (PARTITION BY statement_no)
QUALIFY row_number() OVER (PARTITION BY statement_no ORDER BY received_at DESC NULLS LAST) = 1
