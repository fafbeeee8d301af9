-- Ledger statements with the entity that owns their account.
SELECT *
FROM ledger_statements
JOIN accounts USING (account_no)
JOIN entities USING (entity_id)
