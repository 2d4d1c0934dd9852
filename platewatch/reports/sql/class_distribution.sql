-- uses: view_recalls_analysis
SELECT *, (floor(10000 * RecallCount / sum(RecallCount) OVER (PARTITION BY Source) + 0.5) / 100)::DECIMAL(5, 2)
    AS Percentage
FROM (SELECT Source, USAClassLevel, SeverityLevel, count(*) AS RecallCount FROM view_recalls_analysis GROUP BY ALL)
