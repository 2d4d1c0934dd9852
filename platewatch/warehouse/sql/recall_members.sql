-- Each recall with its members' keys, null where it has none.
-- uses: recalls_in_feed_order, dim_geography, dim_classification, dim_product, dim_company
SELECT r.*, place.GeographyKey AS place_key, origin.GeographyKey AS origin_key, c.ClassificationKey AS class_key,
    p.ProductKey AS product_key, f.CompanyKey AS company_key
FROM recalls_in_feed_order r
    LEFT JOIN dim_geography place
        ON place.NaturalKey = if(r.Source IN ('FDA', 'FSIS'), concat('USA|', r.State), r.Country)
    LEFT JOIN dim_geography origin ON origin.NaturalKey = r.OriginCountry
    LEFT JOIN dim_classification c ON c.Source = r.Source
        AND c.OriginalClassification = coalesce(r.Classification, if(r.Source = 'RASFF', 'unknown', NULL))
        AND coalesce(c.RiskDecision, 'unknown') = coalesce(r.RiskDecision, 'unknown')
    LEFT JOIN dim_product p ON p.Source = r.Source AND p.ProductText = r.ProductText
    LEFT JOIN dim_company f ON f.CompanyName = r.Firm
