WITH batches AS (
    SELECT date_trunc('month', received_at)::DATE AS batch_month, count(*) AS statement_count,
           sum(line_count)::BIGINT AS line_count, sum(net_amount) AS net_amount
    FROM statement_outcomes
    WHERE outcome = 'promoted'
    GROUP BY ALL
), marked AS (
    SELECT *, batch_month = max(batch_month) OVER () AS is_last FROM batches
)
SELECT batch_month, if(is_last, 0, statement_count) AS statements_at_stop,
       if(is_last, 0, line_count) AS lines_at_stop, statement_count, line_count, net_amount,
       if(is_last, 2, 1) AS finished_in_run
FROM marked
