-- uses: page_records
SELECT * FROM page_records QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY page_id, place) = 1
