SELECT statement_no, line_no, op_date, amount, account_no, currency, date_from, date_to,
       entity_id, entity_name, tax_id, tax_office
FROM owned_lines
