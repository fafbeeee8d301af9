SELECT statement_no, line_no, account_no, amount,
       lag(statement_no) OVER alike AS previous_statement_no,
       lag(line_no) OVER alike AS previous_line_no,
       (op_date - lag(op_date) OVER alike)::INTEGER AS days_apart
FROM account_lines
WHERE amount < 0 AND name_key IS NOT NULL
WINDOW alike AS (PARTITION BY account_no, currency, amount, name_key, description
                 ORDER BY op_date, statement_no, line_no)
QUALIFY days_apart <= 3
