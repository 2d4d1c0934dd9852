-- uses: fact_recalls, fact_health_impact, dim_geography, dim_company, dim_product, dim_classification
SELECT * FROM (SELECT count(*) AS TotalRecalls FROM fact_recalls)
    POSITIONAL JOIN (SELECT count(*) AS TotalOutbreaks FROM fact_health_impact)
    POSITIONAL JOIN (SELECT count(DISTINCT State) AS UniqueStates FROM dim_geography)
    POSITIONAL JOIN (SELECT count(*) AS UniqueCompanies FROM dim_company)
    POSITIONAL JOIN (SELECT count(*) AS UniqueProducts FROM dim_product)
    POSITIONAL JOIN (SELECT count(DISTINCT USAClassLevel) AS ClassificationLevels FROM dim_classification)
