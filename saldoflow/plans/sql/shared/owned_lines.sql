-- Ledger lines with their statement and owner.
SELECT *
FROM named_lines
JOIN owned_statements USING (statement_no)
