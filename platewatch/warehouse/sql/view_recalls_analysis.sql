-- uses: fact_recalls, dim_geography, dim_classification, dim_product, dim_company, dim_date
SELECT RecallKey, RecallID, RecallDate, r.Source, place.* EXCLUDE (GeographyKey, NaturalKey),
    origin.Country AS OriginCountry, origin.Region AS OriginRegion,
    OriginalClassification, USAClassLevel, IsPublicHealthAlert, NotificationType, RiskDecision,
    SeverityLevel, SeverityScore, RecallCategory, RecallGroup, RecallSubgroup,
    ProductName, ProductCategory, ProductType, CompanyName, firm.City AS CompanyCity, firm.State AS CompanyState,
    ReasonForRecall, DistributionScope, ActionTaken, Illnesses, Hospitalizations, Deaths,
    Year, Quarter, Month, MonthName, WeekOfYear
FROM fact_recalls r
    LEFT JOIN dim_geography place ON place.GeographyKey = r.GeographyKey
    LEFT JOIN dim_geography origin ON origin.GeographyKey = r.OriginGeographyKey
    LEFT JOIN dim_classification USING (ClassificationKey)
    LEFT JOIN dim_product USING (ProductKey)
    LEFT JOIN dim_company firm USING (CompanyKey)
    LEFT JOIN dim_date USING (DateKey)
