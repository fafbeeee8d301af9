SELECT statement_no, line_no, round(amount, 2)::VARCHAR AS amount,
       round(balance_after, 2)::VARCHAR AS balance_after
FROM ledger_lines
