SELECT delivery_id, statement_no, created_date, date_from
FROM parsed_headers
WHERE starts > created AND ends > created
