-- uses: us_date_readings
WITH checks(TableName, ColumnName, CheckType, width) AS (
    SELECT 'fda_enforcement', unnest(['recall_initiation_date', 'report_date']), 'date', NULL
    UNION ALL SELECT 'fsis_recalls', 'open_date', 'date', NULL
    UNION ALL SELECT 'cdc_outbreaks', unnest(['onset_year', 'onset_month', 'illnesses', 'hospitalizations', 'deaths']),
        'int', NULL
    UNION ALL SELECT 'fda_enforcement', 'recall_number', 'length', 50
    UNION ALL SELECT 'fda_enforcement', unnest(['recalling_firm', 'distribution_pattern']), 'length', 200
    UNION ALL SELECT 'fda_enforcement', unnest(['product_description', 'reason_for_recall']), 'length', 500
    UNION ALL SELECT 'rasff_current', 'distribution', 'length', 200
    UNION ALL SELECT 'cdc_outbreaks', unnest(['etiology', 'food_vehicle']), 'length', 200
), landed AS (
    SELECT 'fda_enforcement' AS TableName, * EXCLUDE (landed_at, openfda) FROM fda_enforcement
    UNION ALL BY NAME SELECT 'fsis_recalls' AS TableName, * FROM fsis_recalls
    UNION ALL BY NAME SELECT 'rasff_current' AS TableName, * FROM rasff_current
    UNION ALL BY NAME SELECT 'cdc_outbreaks' AS TableName, * FROM cdc_outbreaks
), cells AS (
    UNPIVOT landed ON COLUMNS(* EXCLUDE (TableName, row_id)) INTO NAME ColumnName VALUE content
)
SELECT TableName, ColumnName, CheckType, count(content) AS Checked,
    count(content) FILTER (CASE CheckType WHEN 'date' THEN reading IS NULL
        WHEN 'int' THEN content NOT SIMILAR TO '\d{1,9}' ELSE length(content) > width END) AS Violations
FROM checks LEFT JOIN cells USING (TableName, ColumnName) LEFT JOIN us_date_readings ON written = content
GROUP BY ALL
