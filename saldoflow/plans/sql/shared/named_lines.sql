-- Ledger lines with their counterparty's name key, null for a blank name.
SELECT *, nullif(lower(trim(regexp_replace(counterparty, ' +', ' ', 'g'), ' ')), '') AS name_key
FROM ledger_lines
