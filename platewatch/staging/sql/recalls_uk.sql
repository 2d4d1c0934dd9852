-- uses: uk_alerts_flat
SELECT RowId, Reference AS RecallID, AlertDate AS RecallDate, AlertType AS Classification,
    ProductName[1:200] AS ProductText, coalesce(RiskStatement, 'Allergens: ' || Allergens)[1:500] AS ReasonForRecall,
    Countries[1:200] AS DistributionScope
FROM uk_alerts_flat
