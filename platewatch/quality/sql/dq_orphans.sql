-- uses: fact_recalls, fact_health_impact, adverse_events, dim_date
WITH uses(FactTable, KeyColumn, k, known) AS (
    SELECT 'fact_recalls', 'GeographyKey', GeographyKey AS k, k IN (SELECT GeographyKey FROM dim_geography)
    FROM fact_recalls UNION ALL
    SELECT 'fact_recalls', 'OriginGeographyKey', OriginGeographyKey AS k, k IN (SELECT GeographyKey FROM dim_geography)
    FROM fact_recalls UNION ALL
    SELECT 'fact_recalls', 'ClassificationKey', ClassificationKey AS k,
        k IN (SELECT ClassificationKey FROM dim_classification)
    FROM fact_recalls UNION ALL
    SELECT 'fact_recalls', 'ProductKey', ProductKey AS k, k IN (SELECT ProductKey FROM dim_product)
    FROM fact_recalls UNION ALL
    SELECT 'fact_recalls', 'CompanyKey', CompanyKey AS k, k IN (SELECT CompanyKey FROM dim_company)
    FROM fact_recalls UNION ALL
    SELECT 'fact_recalls', 'DateKey', DateKey AS k, k IN (SELECT DateKey FROM dim_date)
    FROM fact_recalls UNION ALL
    SELECT 'fact_health_impact', 'DateKey', DateKey AS k, k IN (SELECT DateKey FROM dim_date)
    FROM fact_health_impact UNION ALL
    SELECT 'fact_adverse_events', 'DateKey', DateKey AS k, k IN (SELECT DateKey FROM dim_date)
    FROM adverse_events
), links(FactTable, KeyColumn) AS (
    SELECT 'fact_recalls',
        unnest(['GeographyKey', 'OriginGeographyKey', 'ClassificationKey', 'ProductKey', 'CompanyKey'])
    UNION ALL SELECT unnest(['fact_recalls', 'fact_health_impact', 'fact_adverse_events']), 'DateKey'
)
SELECT FactTable, KeyColumn, count(uses.FactTable) AS FactRows, count(uses.FactTable) - count(k) AS NullKeys,
    count(k) FILTER (NOT known) AS OrphanRows, count(DISTINCT k) FILTER (NOT known) AS OrphanKeys
FROM links LEFT JOIN uses USING (FactTable, KeyColumn) GROUP BY ALL
