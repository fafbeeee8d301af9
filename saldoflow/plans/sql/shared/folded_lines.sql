-- Staged lines with a folded statement number, and empty text for null.
SELECT delivery_id,
       upper(rtrim(coalesce(statement_no, ''), ' ')) AS statement_no,
       coalesce(line_no, '') AS line_no,
       coalesce(op_date, '') AS op_date,
       coalesce(amount, '') AS amount,
       coalesce(balance_after, '') AS balance_after,
       coalesce(counterparty, '') AS counterparty,
       coalesce(description, '') AS description
FROM raw_lines
