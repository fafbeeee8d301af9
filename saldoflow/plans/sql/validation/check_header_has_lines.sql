SELECT delivery_id, statement_no, account_no
FROM folded_headers
ANTI JOIN folded_lines USING (delivery_id, statement_no)
