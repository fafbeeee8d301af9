SELECT delivery_id, statement_no, number AS line_no, day AS op_date,
       money AS amount, balance AS balance_after, counterparty, description,
       number IS NOT NULL AND day IS NOT NULL
           AND money IS NOT NULL AND balance IS NOT NULL AS complete
FROM parsed_lines
