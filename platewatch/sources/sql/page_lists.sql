-- Each page with its status and its list of records.
SELECT page_id, file_name,
    CASE WHEN document IS NULL THEN 'corrupt' WHEN json_type(document) = 'ARRAY' THEN 'bare'
        WHEN json_type(document, '$.results') = 'ARRAY' THEN 'wrapped' ELSE 'no_results' END AS status,
    CASE status WHEN 'bare' THEN json_extract(document, '$[*]')
        WHEN 'wrapped' THEN json_extract(document, '$.results[*]') END AS items
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM fda_pages)
