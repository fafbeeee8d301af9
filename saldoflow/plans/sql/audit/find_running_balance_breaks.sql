WITH walked AS (
    SELECT *, coalesce(lag(balance_after) OVER in_order, opening_balance) AS previous_balance,
           sum(amount) OVER in_order AS amounts_so_far
    FROM account_lines
    WINDOW in_order AS (PARTITION BY statement_no ORDER BY line_no)
)
SELECT statement_no, line_no, previous_balance, amount, balance_after,
       balance_after - previous_balance - amount AS difference,
       balance_after - opening_balance - amounts_so_far AS drift
FROM walked
WHERE difference <> 0
