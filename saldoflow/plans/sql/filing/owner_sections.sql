WITH fields AS (
    SELECT entity_id, map(list(field), list(content)) AS value
    FROM entities UNPIVOT (text FOR field IN (COLUMNS(* EXCLUDE (entity_id))))
    JOIN xml_texts USING (text)
    GROUP BY ALL
)
SELECT statement_no, entity_id,
       '<tns:Podmiot1><tns:IdentyfikatorPodmiotu>'
       || '<etd:NIP>' || value['tax_id'] || '</etd:NIP>'
       || '<etd:PelnaNazwa>' || value['entity_name'] || '</etd:PelnaNazwa>'
       || '<etd:REGON>' || value['registry_id'] || '</etd:REGON>'
       || '</tns:IdentyfikatorPodmiotu><tns:AdresPodmiotu>'
       || '<etd:KodKraju>PL</etd:KodKraju>'
       || '<etd:Wojewodztwo>' || value['province'] || '</etd:Wojewodztwo>'
       || '<etd:Powiat>' || value['county'] || '</etd:Powiat>'
       || '<etd:Gmina>' || value['municipality'] || '</etd:Gmina>'
       || '<etd:Ulica>' || value['street'] || '</etd:Ulica>'
       || '<etd:NrDomu>' || value['house_no'] || '</etd:NrDomu>'
       || '<etd:NrLokalu>' || value['unit_no'] || '</etd:NrLokalu>'
       || '<etd:Miejscowosc>' || value['city'] || '</etd:Miejscowosc>'
       || '<etd:KodPocztowy>' || value['postcode'] || '</etd:KodPocztowy>'
       || '<etd:Poczta>' || value['post_office'] || '</etd:Poczta>'
       || '</tns:AdresPodmiotu></tns:Podmiot1>' AS xml
FROM owned_statements
JOIN fields USING (entity_id)
