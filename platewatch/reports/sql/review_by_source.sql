-- uses: recalls_harmonized, recall_reasons_classified
SELECT Source, count(*) FILTER (RecallCategory = 'Product Contaminant') AS ProductContaminant,
    count(*) FILTER (RecallCategory = 'Process Issue') AS ProcessIssue,
    count(*) FILTER (RecallCategory = 'Other') AS Other
FROM recalls_harmonized JOIN recall_reasons_classified USING (Feed, RowId) GROUP BY Source
