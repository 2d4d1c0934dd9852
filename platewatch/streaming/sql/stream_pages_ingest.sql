-- uses: fda_pages_ingest, page_records
SELECT * FROM fda_pages_ingest
    JOIN (SELECT recall_number, count(*) AS sightings FROM page_records GROUP BY ALL) USING (recall_number)
