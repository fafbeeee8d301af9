SELECT statement_no, strftime(created_date, '%Y-%m-%d') AS created_date,
       strftime(date_from, '%Y-%m-%d') AS date_from, strftime(date_to, '%Y-%m-%d') AS date_to
FROM ledger_statements
