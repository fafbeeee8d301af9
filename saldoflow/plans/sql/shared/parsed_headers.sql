-- Staged headers with their values beside the texts.
SELECT h.*, c.value AS created, f.value AS starts, t.value AS ends,
       o.value AS opening, k.value AS closing
FROM folded_headers h
JOIN date_texts c ON c.raw_text = h.created_date
JOIN date_texts f ON f.raw_text = h.date_from
JOIN date_texts t ON t.raw_text = h.date_to
JOIN amount_texts o ON o.raw_text = h.opening_balance
JOIN amount_texts k ON k.raw_text = h.closing_balance
