WITH resent AS (
    SELECT delivery_id, statement_no FROM statement_outcomes WHERE outcome = 'already_stored'
), delivered AS (
    SELECT * FROM resent JOIN type_lines USING (delivery_id, statement_no)
), kept AS (
    SELECT * FROM resent JOIN ledger_lines USING (statement_no)
)
SELECT delivery_id, statement_no, line_no,
       CASE WHEN k.amount IS NULL THEN 'added' WHEN d.amount IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       k.amount AS stored_amount, d.amount AS new_amount
FROM delivered d
FULL JOIN kept k USING (delivery_id, statement_no, line_no)
WHERE d.amount IS DISTINCT FROM k.amount OR d.op_date <> k.op_date
   OR d.balance_after <> k.balance_after OR d.description <> k.description
   OR d.counterparty <> coalesce(k.counterparty, '')
