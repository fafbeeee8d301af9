SELECT statement_no, account_no, opening_balance, closing_balance, currency,
       created_date, date_from, date_to, entity_id, entity_name, tax_id, tax_office
FROM owned_statements
