SELECT statement_no, line_no, op_date::VARCHAR AS op_date, round(amount, 2)::VARCHAR AS amount,
       round(balance_after, 2)::VARCHAR AS balance_after, counterparty, description
FROM owned_lines
