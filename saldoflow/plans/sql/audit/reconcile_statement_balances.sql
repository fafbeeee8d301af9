SELECT statement_no, net_amount,
       closing_balance - opening_balance - net_amount AS difference, last_balance,
       CASE WHEN line_count = 0 THEN 'no_lines'
            WHEN difference <> 0 THEN 'total_mismatch'
            WHEN last_balance <> closing_balance THEN 'last_line_mismatch'
            ELSE 'ok' END AS status
FROM statement_totals
