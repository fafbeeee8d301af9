SELECT statement_no, entity_id,
       regexp_extract(xml, '(?s)<tns:IdentyfikatorPodmiotu>.*</tns:IdentyfikatorPodmiotu>') AS xml
FROM owner_sections
