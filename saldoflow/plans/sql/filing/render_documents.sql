WITH pieces AS (
    SELECT statement_no, 1 AS place, 'open' AS section, NULL::BIGINT AS line_no,
           '<tns:JPK xmlns:tns="http://jpk.mf.gov.pl/wzor/2016/03/09/03092//" xmlns:etd='
           || '"http://crd.gov.pl/xml/schematy/dziedzinowe/mf/2016/01/25/eD/DefinicjeTypy/"'
           || ' xmlns:kck='
           || '"http://crd.gov.pl/xml/schematy/dziedzinowe/mf/2013/05/23/eD/KodyCECHKRAJOW/"'
           || ' xmlns:xsd="http://www.w3.org/2001/XMLSchema">' AS xml
    FROM ledger_statements
    UNION ALL SELECT statement_no, 2, 'filing', NULL, xml FROM filing_sections
    UNION ALL SELECT statement_no, 3, 'owner', NULL, xml FROM owner_sections
    UNION ALL SELECT statement_no, 4, 'account', NULL, account_xml FROM account_balance_sections
    UNION ALL SELECT statement_no, 5, 'balances', NULL, balances_xml FROM account_balance_sections
    UNION ALL SELECT statement_no, 6, 'line', line_no, xml FROM line_sections
    UNION ALL SELECT statement_no, 7, 'control', NULL, xml FROM control_sections
    UNION ALL SELECT statement_no, 8, 'close', NULL, '</tns:JPK>' FROM ledger_statements
)
SELECT statement_no,
       row_number() OVER (PARTITION BY statement_no ORDER BY place, line_no) AS piece_no,
       section, line_no,
       CASE WHEN section NOT IN ('open', 'filing', 'close') THEN
           array_to_string(regexp_extract_all(xml, '<[^/>]+>([^<]*)</', 1), '|')
               .replace('&#xD;', chr(13)).replace('&lt;', '<').replace('&gt;', '>')
               .replace('&amp;', '&')
       END AS leaf_text,
       xml
FROM pieces
SEMI JOIN owned_statements USING (statement_no)
