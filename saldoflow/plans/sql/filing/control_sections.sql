SELECT statement_no,
       '<tns:WyciagCtrl>'
       || '<tns:LiczbaWierszy>' || line_count || '</tns:LiczbaWierszy>'
       || '<tns:SumaObciazen>' || round(debit_total, 2) || '</tns:SumaObciazen>'
       || '<tns:SumaUznan>' || round(credit_total, 2) || '</tns:SumaUznan>'
       || '</tns:WyciagCtrl>' AS xml
FROM statement_totals
