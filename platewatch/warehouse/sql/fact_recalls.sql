-- uses: recall_members, recall_reasons_classified
SELECT RecallKey, RecallID, EventID, RecallDate, Source, coalesce(place_key, 1) AS GeographyKey,
    if(Source = 'FDA' AND OriginCountry = 'United States', place_key, origin_key) AS OriginGeographyKey,
    coalesce(class_key, 1) AS ClassificationKey, coalesce(product_key, 1) AS ProductKey,
    coalesce(company_key, 1) AS CompanyKey, strftime(RecallDate, '%Y%m%d')::INT AS DateKey, ReasonForRecall,
    RecallCategory, RecallGroup, RecallSubgroup, DistributionScope, ActionTaken,
    NULL::INT AS Illnesses, NULL::INT AS Hospitalizations, NULL::INT AS Deaths
FROM recall_members JOIN recall_reasons_classified USING (Feed, RowId)
