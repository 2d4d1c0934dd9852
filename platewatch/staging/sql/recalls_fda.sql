-- uses: fda_food_rows, recall_dates_parsed, country_names_harmonized
SELECT row_id AS RowId, recall_number AS RecallID, event_id AS EventID, d.RecallDate, f.state AS State,
    c.Country AS OriginCountry, f.classification AS Classification, product_description[1:200] AS ProductText,
    recalling_firm[1:200] AS Firm, reason_for_recall[1:500] AS ReasonForRecall,
    distribution_pattern[1:200] AS DistributionScope
FROM fda_food_rows f
    JOIN recall_dates_parsed d ON d.Feed = 'fda_enforcement' AND d.RowId = f.row_id
    LEFT JOIN country_names_harmonized c ON c.RawName = f.country AND c.Country NOT LIKE '%,%'
