-- uses: view_recalls_analysis
SELECT OriginCountry, Country, count(*) AS RecallCount, count(*) FILTER (SeverityLevel = 'High') AS HighSeverityRecalls,
    count(*) / sum(count(*)) OVER (PARTITION BY OriginCountry) AS OriginShare, OriginCountry <> Country AS IsImport,
    first(RecallGroup ORDER BY in_group DESC, RecallGroup) AS TopGroup
FROM (SELECT *, count(*) OVER (PARTITION BY OriginCountry, Country, RecallGroup) AS in_group FROM view_recalls_analysis)
WHERE OriginCountry IS NOT NULL GROUP BY OriginCountry, Country
