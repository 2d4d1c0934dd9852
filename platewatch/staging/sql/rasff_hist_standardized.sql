-- uses: rasff_hist_dated
SELECT row_id AS RowId, reference AS Reference, notified AS NotifiedDate, notifying AS NotifyingCountry,
    origin AS Origin, product_type AS ProductType, type2 AS Classification, NULL::VARCHAR AS RiskDecision,
    subject AS Subject, product AS Product, product_category AS Category, action_taken AS ActionTaken,
    distribution_status AS Distribution, substance_finding AS Substance, hazard_category AS HazardCategory,
    substance_finding || ' - {' || coalesce(hazard_category, '') || '}' AS Hazards
FROM rasff_hist_dated WHERE notified BETWEEN DATE '2012-01-01' AND DATE '2020-12-31'
