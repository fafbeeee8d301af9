-- Ledger lines with their statement.
SELECT *
FROM named_lines
JOIN ledger_statements USING (statement_no)
