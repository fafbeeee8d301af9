-- One row for each staged value that the ledger requires.
SELECT delivery_id, statement_no, column_name, raw_text
FROM folded_headers
UNPIVOT (raw_text FOR column_name IN
         (created_date, date_from, date_to, opening_balance, closing_balance))
UNION ALL
SELECT delivery_id, statement_no, column_name, raw_text
FROM folded_lines
UNPIVOT (raw_text FOR column_name IN (line_no, op_date, amount, balance_after))
