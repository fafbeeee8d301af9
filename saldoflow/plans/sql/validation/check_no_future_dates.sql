SELECT delivery_id, statement_no, created_date, date_from, date_to, received_at::DATE AS as_of
FROM parsed_headers
JOIN deliveries USING (delivery_id)
WHERE created >= as_of OR starts >= as_of OR ends >= as_of
