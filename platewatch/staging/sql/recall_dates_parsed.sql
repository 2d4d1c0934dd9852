-- uses: us_date_readings
SELECT *, strftime(RecallDate, '%Y%m%d')::INT AS DateKey, year(RecallDate)::INT AS Year
FROM (
    SELECT 'fda_enforcement' AS Feed, row_id AS RowId, coalesce(started.reading, reported.reading) AS RecallDate,
        started.reading IS NULL AND reported.reading IS NOT NULL AS UsedFallback
    FROM fda_enforcement
        LEFT JOIN us_date_readings started ON started.written = recall_initiation_date
        LEFT JOIN us_date_readings reported ON reported.written = report_date
    UNION ALL
    SELECT 'fsis_recalls', row_id, reading, false FROM fsis_recalls LEFT JOIN us_date_readings ON written = open_date
)
