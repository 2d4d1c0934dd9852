-- uses: recalls_harmonized, recall_reasons_classified
SELECT year(RecallDate)::INT AS Year, month(RecallDate)::INT AS Month, RecallCategory, RecallGroup,
    count(*) AS RecallCount, count(*) FILTER (Classification = 'Class I') AS ClassI_Count
FROM recalls_harmonized JOIN recall_reasons_classified USING (Feed, RowId)
WHERE Source = 'FDA' AND RecallDate IS NOT NULL GROUP BY ALL
