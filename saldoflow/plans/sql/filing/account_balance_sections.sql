SELECT statement_no,
       '<tns:NumerRachunku><tns:NumerRachunku>' || content
       || '</tns:NumerRachunku></tns:NumerRachunku>' AS account_xml,
       '<tns:Salda>'
       || '<tns:SaldoPoczatkowe>' || round(opening_balance, 2) || '</tns:SaldoPoczatkowe>'
       || '<tns:SaldoKoncowe>' || round(closing_balance, 2) || '</tns:SaldoKoncowe>'
       || '</tns:Salda>' AS balances_xml
FROM ledger_statements
JOIN xml_texts ON text = account_no
