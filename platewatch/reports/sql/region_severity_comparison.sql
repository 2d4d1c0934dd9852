-- uses: view_recalls_analysis
SELECT Region, Year, RecallGroup, count(*) AS RecallCount,
    count(*) FILTER (SeverityLevel = 'High') AS HighSeverityRecalls,
    avg(SeverityScore) FILTER (SeverityLevel <> 'Unknown') AS AvgSeverityScore,
    count(*) / sum(count(*)) OVER (PARTITION BY Region, Year) AS GroupShare
FROM view_recalls_analysis WHERE Year IS NOT NULL GROUP BY Region, Year, RecallGroup
