SELECT delivery_id, received_at
FROM deliveries
ANTI JOIN raw_headers USING (delivery_id)
