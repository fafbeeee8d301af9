WITH winners AS (
    SELECT *, outcome = 'already_stored' AS was_stored
    FROM statement_outcomes
    WHERE outcome IN ('promoted', 'resent', 'already_stored')
    QUALIFY row_number() OVER (PARTITION BY statement_no
                               ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT statement_no, if(was_stored, 'replaced', 'inserted') AS action, delivery_id,
       if(was_stored, 2, 1) AS filing_purpose, account_no, closing_balance, line_count, net_amount
FROM winners
UNION ALL
SELECT statement_no, 'kept', NULL, 1, account_no, closing_balance, line_count, net_amount
FROM statement_totals
ANTI JOIN winners USING (statement_no)
