SELECT delivery_id, statement_no, date_from, date_to
FROM parsed_headers
WHERE ends < starts
