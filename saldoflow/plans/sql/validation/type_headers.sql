SELECT delivery_id, statement_no, account_no, currency,
       opening AS opening_balance, closing AS closing_balance,
       created AS created_date, starts AS date_from, ends AS date_to,
       opening IS NOT NULL AND closing IS NOT NULL AND created IS NOT NULL
           AND starts IS NOT NULL AND ends IS NOT NULL AS complete
FROM parsed_headers
