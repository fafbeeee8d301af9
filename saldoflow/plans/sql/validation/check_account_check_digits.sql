SELECT account_no,
       CASE WHEN NOT regexp_full_match(account_no, '[A-Z]{2}[0-9]{26}') THEN 'bad_format'
            WHEN TRY_CAST(account_no[5:] || (ascii(account_no[1]) - 55)
                          || (ascii(account_no[2]) - 55) || account_no[3:4] AS HUGEINT) % 97 = 1
            THEN 'valid'
            ELSE 'bad_check' END AS status,
       entity_id IS NOT NULL AS registered,
       count(delivery_id) AS header_count
FROM accounts
FULL JOIN folded_headers USING (account_no)
GROUP BY ALL
