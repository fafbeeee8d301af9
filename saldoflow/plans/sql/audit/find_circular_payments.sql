WITH legs AS (
    SELECT currency, date_trunc('month', op_date)::DATE AS op_month, payer, payee,
           sum(-amount) AS total
    FROM entity_payments
    GROUP BY ALL
)
SELECT a.currency, a.op_month, a.payer AS entity_a, b.payer AS entity_b, c.payer AS entity_c,
       least(a.total, b.total, c.total) AS circulated
FROM legs a
JOIN legs b ON b.currency = a.currency AND b.op_month = a.op_month AND b.payer = a.payee
JOIN legs c ON c.currency = a.currency AND c.op_month = a.op_month AND c.payer = b.payee
WHERE c.payee = a.payer AND a.payer < b.payer AND a.payer < c.payer
