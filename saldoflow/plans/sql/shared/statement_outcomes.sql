-- The typed headers of accepted deliveries with their line figures and outcome.
WITH line_figures AS (
    SELECT delivery_id, statement_no, count(*) AS line_count, sum(amount) AS net_amount,
           count(DISTINCT line_no) AS line_numbers, bool_and(complete) AS lines_complete
    FROM type_lines
    GROUP BY ALL
), checked AS (
    SELECT h.*, d.received_at, l.line_count, l.net_amount,
           CASE WHEN NOT (h.complete AND l.lines_complete) THEN 'bad_value'
                WHEN l.line_numbers < l.line_count THEN 'repeated_line'
                WHEN h.statement_no IN (SELECT statement_no FROM ledger_statements)
                THEN 'already_stored' END AS refusal
    FROM type_headers h
    JOIN deliveries d USING (delivery_id)
    JOIN validate_deliveries v USING (delivery_id)
    JOIN line_figures l USING (delivery_id, statement_no)
    WHERE v.status = 'accepted'
)
SELECT *,
       row_number() OVER (PARTITION BY statement_no, refusal
                          ORDER BY received_at, delivery_id) AS turn,
       coalesce(refusal, if(turn = 1, 'promoted', 'resent')) AS outcome
FROM checked
