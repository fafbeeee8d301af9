-- Each free text of the ledger and its owners as XML element content.
WITH texts AS (
    SELECT unnest([counterparty, description]) AS text FROM ledger_lines
    UNION SELECT unnest([account_no, currency]) FROM ledger_statements
    UNION SELECT unnest([*COLUMNS(*)]) FROM entities
)
SELECT text,
       regexp_replace(text, '[^\t\n\r\x{20}-\x{FFFD}\x{10000}-\x{10FFFF}]', '', 'g')
           .replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
           .replace(chr(13), '&#xD;') AS content
FROM texts
