-- uses: rasff_hist_standardized, rasff_current_standardized, country_names_harmonized
SELECT Feed, n.RowId, Reference AS RecallID, NotifiedDate AS RecallDate, notifier.Country,
    maker.Country AS OriginCountry, Classification, RiskDecision, Subject[1:200] AS ProductText, Product, Category,
    if(Substance <> '', Substance || ' (' || coalesce(HazardCategory, '') || ')', nullif(HazardCategory, ''))[1:500]
        AS ReasonForRecall,
    Distribution[1:200] AS DistributionScope, ActionTaken[1:200] AS ActionTaken
FROM (
    SELECT 'rasff_hist' AS Feed, * FROM rasff_hist_standardized
    UNION ALL SELECT 'rasff_current', * FROM rasff_current_standardized
) n
    LEFT JOIN country_names_harmonized notifier
        ON notifier.RawName = NotifyingCountry AND notifier.Country NOT LIKE '%,%'
    LEFT JOIN country_names_harmonized maker ON maker.RawName = Origin AND maker.Country NOT LIKE '%,%'
WHERE lower(ProductType) = 'food'
