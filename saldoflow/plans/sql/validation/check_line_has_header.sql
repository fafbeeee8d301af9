SELECT delivery_id, statement_no, line_no
FROM folded_lines
ANTI JOIN folded_headers USING (delivery_id, statement_no)
