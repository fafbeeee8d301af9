-- Staged lines with their values beside the texts.
SELECT l.*, n.value AS number, d.value AS day, a.value AS money, b.value AS balance
FROM folded_lines l
JOIN line_no_texts n ON n.raw_text = l.line_no
JOIN date_texts d ON d.raw_text = l.op_date
JOIN amount_texts a ON a.raw_text = l.amount
JOIN amount_texts b ON b.raw_text = l.balance_after
