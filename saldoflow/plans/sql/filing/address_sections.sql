SELECT statement_no, entity_id,
       regexp_extract(xml, '(?s)<tns:AdresPodmiotu>.*</tns:AdresPodmiotu>') AS xml
FROM owner_sections
