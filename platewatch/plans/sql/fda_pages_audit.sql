-- uses: page_lists, page_records, first_page_records
SELECT page_id AS PageId, file_name AS FileName, status AS Status,
    coalesce(len([item FOR item IN items IF json_type(item) = 'OBJECT']), 0) AS RecordCount,
    RecordCount - (SELECT count(*) FROM page_records r WHERE r.page_id = p.page_id) AS Unnumbered,
    (SELECT count(*) FROM first_page_records r WHERE r.page_id = p.page_id) AS NewRecords
FROM page_lists p
