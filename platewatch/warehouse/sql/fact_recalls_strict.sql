-- uses: recall_members
SELECT RecallKey, Source, coalesce(place_key, -1) AS GeographyKey, coalesce(class_key, -1) AS ClassificationKey,
    coalesce(product_key, -1) AS ProductKey, coalesce(company_key, -1) AS CompanyKey,
    (4 - list_count([place_key, class_key, product_key, company_key]))::INT AS UnknownKeys
FROM recall_members
