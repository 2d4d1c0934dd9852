-- uses: fact_recalls, dim_classification
SELECT r.Source, EventID, count(*) AS RecallCount, count(DISTINCT ProductKey) AS Products, min(RecallDate) AS FirstDate,
    max(SeverityScore) AS MaxSeverityScore, string_agg(DISTINCT RecallGroup, ', ' ORDER BY RecallGroup) AS RecallGroups
FROM fact_recalls r LEFT JOIN dim_classification USING (ClassificationKey) WHERE EventID IS NOT NULL GROUP BY ALL
