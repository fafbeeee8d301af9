WITH debits AS (
    SELECT l.*, payee.entity_id AS payee_id, payer.name_key AS payer_name
    FROM owned_lines l
    JOIN entity_names payee ON payee.name_key = l.name_key AND payee.is_sole
    JOIN entity_names payer ON payer.entity_id = l.entity_id
    WHERE l.amount < 0
)
SELECT d.statement_no, d.line_no, d.entity_id AS payer_id, d.payee_id, d.amount,
       count(c.line_no) OVER (PARTITION BY d.statement_no, d.line_no) AS candidate_count,
       c.statement_no AS credit_statement_no, c.line_no AS credit_line_no,
       (c.op_date - d.op_date)::INTEGER AS days_later
FROM debits d
LEFT JOIN owned_lines c
       ON c.entity_id = d.payee_id AND c.account_no <> d.account_no AND c.currency = d.currency
      AND c.amount = -d.amount AND c.name_key = d.payer_name
      AND c.op_date BETWEEN d.op_date AND d.op_date + 2
QUALIFY row_number() OVER (PARTITION BY d.statement_no, d.line_no
                           ORDER BY c.op_date, c.statement_no, c.line_no) = 1
