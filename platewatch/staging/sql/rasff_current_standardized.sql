-- uses: rasff_current_dated
SELECT row_id AS RowId, reference AS Reference, notified AS NotifiedDate, notifying_country AS NotifyingCountry,
    origin AS Origin, product_type AS ProductType, classification AS Classification, risk_decision AS RiskDecision,
    subject AS Subject, NULL::VARCHAR AS Product, category AS Category, NULL::VARCHAR AS ActionTaken,
    distribution AS Distribution,
    if(parts.found <> '', regexp_replace(parts.found, padding, '', 'g'), hazards) AS Substance,
    if(parts.found <> '', regexp_replace(parts.kind, padding, '', 'g'), NULL) AS HazardCategory,
    hazards AS Hazards
FROM (
    SELECT *, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$' AS padding,
        regexp_extract(hazards, '^(.+?)[\t-\r\x85\pZ]*-[\t-\r\x85\pZ]*\{(.+?)\}', ['found', 'kind']) AS parts
    FROM rasff_current_dated WHERE notified >= DATE '2021-01-01'
)
