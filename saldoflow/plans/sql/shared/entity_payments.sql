-- Debits of one entity that name exactly one other.
SELECT l.entity_id AS payer, n.entity_id AS payee, l.currency, l.op_date, l.amount
FROM owned_lines l
JOIN entity_names n USING (name_key)
WHERE l.amount < 0 AND n.is_sole AND n.entity_id <> l.entity_id
