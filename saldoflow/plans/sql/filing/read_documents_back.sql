SELECT statement_no, tax_id, account_no,
       count(line_no) AS declared_lines,
       round(coalesce(sum(amount) FILTER (amount < 0), 0), 2) AS declared_debit,
       round(coalesce(sum(amount) FILTER (amount > 0), 0), 2) AS declared_credit,
       count(line_no) AS line_elements,
       count(line_no) FILTER (counterparty IS NULL) AS unnamed_lines,
       coalesce(sum(round(amount, 2)) FILTER (amount < 0), 0) AS summed_debit,
       coalesce(sum(round(amount, 2)) FILTER (amount > 0), 0) AS summed_credit,
       declared_debit = summed_debit AND declared_credit = summed_credit AS consistent
FROM owned_statements
LEFT JOIN ledger_lines USING (statement_no)
GROUP BY statement_no, tax_id, account_no
