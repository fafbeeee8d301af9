-- Every ledger statement with the count and sums of its lines.
SELECT s.*,
       count(l.line_no) AS line_count,
       coalesce(sum(l.amount) FILTER (l.amount < 0), 0) AS debit_total,
       coalesce(sum(l.amount) FILTER (l.amount > 0), 0) AS credit_total,
       coalesce(sum(l.amount), 0) AS net_amount,
       arg_max(l.balance_after, l.line_no) AS last_balance
FROM ledger_statements s
LEFT JOIN ledger_lines l USING (statement_no)
GROUP BY ALL
