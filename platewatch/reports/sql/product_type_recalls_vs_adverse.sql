-- uses: view_recalls_analysis, adverse_events
WITH recalls AS (
    SELECT Year, ProductType, count(*) AS n FROM view_recalls_analysis
    WHERE Source = 'FDA' AND Year IS NOT NULL AND ProductType IS NOT NULL GROUP BY ALL
), harms AS (
    SELECT Year, ProductType, count(*) AS n,
        count(*) FILTER (HasHospitalization OR HasDeath OR HasLifeThreatening OR HasDisability) AS serious
    FROM adverse_events WHERE DateKey IS NOT NULL GROUP BY ALL
)
SELECT Year, ProductType, coalesce(recalls.n, 0) AS RecallCount, coalesce(harms.n, 0) AS Reports,
    coalesce(serious, 0) AS SeriousReports, coalesce(harms.n / recalls.n, 0) AS ReportsPerRecall
FROM recalls FULL JOIN harms USING (Year, ProductType)
