SELECT statement_no, line_no,
       row_number() OVER (PARTITION BY statement_no ORDER BY line_no) AS line_position,
       '<tns:WyciagWiersz>'
       || '<tns:NumerWiersza>' || line_no || '</tns:NumerWiersza>'
       || '<tns:DataOperacji>' || op_date || '</tns:DataOperacji>'
       || coalesce('<tns:NazwaPodmiotu>' || c.content || '</tns:NazwaPodmiotu>', '')
       || '<tns:OpisOperacji>' || d.content || '</tns:OpisOperacji>'
       || '<tns:KwotaOperacji>' || round(amount, 2) || '</tns:KwotaOperacji>'
       || '<tns:SaldoOperacji>' || round(balance_after, 2) || '</tns:SaldoOperacji>'
       || '</tns:WyciagWiersz>' AS xml
FROM ledger_lines
JOIN xml_texts d ON d.text = description
LEFT JOIN xml_texts c ON c.text = counterparty
