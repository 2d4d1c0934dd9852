-- All recalls with every source's own columns and their running number.
-- uses: recalls_fda, recalls_fsis, recalls_rasff, recalls_uk, fda_food_rows
SELECT *, row_number() OVER (ORDER BY Source, Feed DESC, RowId) AS RecallKey
FROM (
    SELECT r.*, 'fda_enforcement' AS Feed, 'FDA' AS Source, 'United States' AS Country, product_description
    FROM recalls_fda r JOIN fda_food_rows ON row_id = r.RowId
    UNION ALL BY NAME
    SELECT *, 'fsis_recalls' AS Feed, 'FSIS' AS Source, 'United States' AS Country, RecallID AS EventID
    FROM recalls_fsis
    UNION ALL BY NAME
    SELECT *, 'RASFF' AS Source, RecallID AS EventID FROM recalls_rasff
    UNION ALL BY NAME
    SELECT *, 'uk_alerts' AS Feed, 'UK_FSA' AS Source, 'United Kingdom' AS Country, RecallID AS EventID FROM recalls_uk
)
