SELECT statement_no,
       lag(line_no, 1, 0) OVER (PARTITION BY statement_no ORDER BY line_no) + 1 AS first_missing,
       line_no - 1 AS last_missing, line_no - first_missing AS missing_count
FROM ledger_lines
WHERE line_no >= 1
QUALIFY missing_count > 0
