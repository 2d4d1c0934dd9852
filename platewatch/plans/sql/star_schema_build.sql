-- uses: dim_date, dim_geography, dim_classification, dim_product, dim_company, fact_recalls, fact_health_impact
SELECT 'dim_date' AS TableName, count(*) AS RowCount, min(DateKey) AS MinKey, max(DateKey) AS MaxKey FROM dim_date
UNION ALL SELECT 'dim_geography', count(*), min(GeographyKey), max(GeographyKey) FROM dim_geography
UNION ALL SELECT 'dim_classification', count(*), min(ClassificationKey), max(ClassificationKey) FROM dim_classification
UNION ALL SELECT 'dim_product', count(*), min(ProductKey), max(ProductKey) FROM dim_product
UNION ALL SELECT 'dim_company', count(*), min(CompanyKey), max(CompanyKey) FROM dim_company
UNION ALL SELECT 'fact_recalls', count(*), min(RecallKey), max(RecallKey) FROM fact_recalls
UNION ALL SELECT 'fact_health_impact', count(*), min(HealthImpactKey), max(HealthImpactKey) FROM fact_health_impact
