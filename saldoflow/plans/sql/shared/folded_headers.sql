-- Staged headers with folded keys, and empty text for null.
SELECT delivery_id,
       upper(rtrim(coalesce(statement_no, ''), ' ')) AS statement_no,
       upper(rtrim(coalesce(account_no, ''), ' ')) AS account_no,
       upper(rtrim(coalesce(currency, ''), ' ')) AS currency,
       coalesce(created_date, '') AS created_date,
       coalesce(date_from, '') AS date_from,
       coalesce(date_to, '') AS date_to,
       coalesce(opening_balance, '') AS opening_balance,
       coalesce(closing_balance, '') AS closing_balance
FROM raw_headers
