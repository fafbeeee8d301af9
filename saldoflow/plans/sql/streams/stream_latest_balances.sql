SELECT account_no, currency, statement_no, date_to, closing_balance,
       count(*) OVER (PARTITION BY account_no, currency) AS statement_count
FROM ledger_statements
QUALIFY row_number() OVER (PARTITION BY account_no, currency
                           ORDER BY date_to DESC, created_date DESC, statement_no DESC) = 1
