-- Each request once, with its folded number and the mode in which it is served.
SELECT DISTINCT request_id, requested_at,
       upper(rtrim(coalesce(statement_no, ''), ' ')) AS statement_no,
       CASE lower(rtrim(return_mode, ' ')) WHEN 'headers' THEN 'headers'
                                           WHEN 'details' THEN 'details'
                                           ELSE 'xml' END AS served_mode
FROM report_requests
