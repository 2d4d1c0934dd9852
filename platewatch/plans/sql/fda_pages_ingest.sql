-- uses: first_page_records, us_date_readings
SELECT r.* EXCLUDE (page_id, place) REPLACE (started.reading AS recall_initiation_date, reported.reading AS report_date)
FROM first_page_records r
    LEFT JOIN us_date_readings started ON started.written = r.recall_initiation_date
    LEFT JOIN us_date_readings reported ON reported.written = r.report_date
