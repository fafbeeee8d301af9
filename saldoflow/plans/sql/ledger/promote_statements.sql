SELECT delivery_id, statement_no, outcome, line_count,
       if(outcome = 'promoted', net_amount, NULL) AS net_amount
FROM statement_outcomes
