-- uses: us_date_readings
SELECT row_id AS RowId, recall_number AS RecallID, reading AS RecallDate, recall_class AS Classification,
    product[1:200] AS ProductText, species AS Species, problem_type[1:500] AS ReasonForRecall
FROM (SELECT row_id, nullif(nullif(nullif(COLUMNS(* EXCLUDE row_id), ''), 'None'), 'nan') FROM fsis_recalls)
    LEFT JOIN us_date_readings ON written = open_date
WHERE langcode = 'English' AND recall_type IS DISTINCT FROM 'Public Health Alert'
