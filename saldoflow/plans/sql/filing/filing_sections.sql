SELECT statement_no, '1-0' AS schema_version, '1' AS form_variant, '1' AS filing_purpose,
       '2024-10-01T08:00:00.250' AS generated_at,
       s.date_from || 'T00:00:00' AS date_from, s.date_to || 'T00:00:00' AS date_to,
       currency, tax_office,
       '<tns:Naglowek>'
       || '<tns:KodFormularza wersjaSchemy="1-0" kodSystemowy="JPK_WB (1)">'
       || 'JPK_WB</tns:KodFormularza>'
       || '<tns:WariantFormularza>1</tns:WariantFormularza>'
       || '<tns:CelZlozenia>1</tns:CelZlozenia>'
       || '<tns:DataWytworzeniaJPK>' || generated_at || '</tns:DataWytworzeniaJPK>'
       || '<tns:DataOd>' || s.date_from || 'T00:00:00</tns:DataOd>'
       || '<tns:DataDo>' || s.date_to || 'T00:00:00</tns:DataDo>'
       || '<tns:DomyslnyKodWaluty>' || c.content || '</tns:DomyslnyKodWaluty>'
       || '<tns:KodUrzedu>' || o.content || '</tns:KodUrzedu>'
       || '</tns:Naglowek>' AS xml
FROM owned_statements s
JOIN xml_texts c ON c.text = s.currency
JOIN xml_texts o ON o.text = s.tax_office
