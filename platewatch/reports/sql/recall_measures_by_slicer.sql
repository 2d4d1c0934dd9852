-- uses: view_recalls_analysis
SELECT ['Year+Source+USAClassLevel', 'Year+Source', 'Year+USAClassLevel', 'Year', 'Source+USAClassLevel', 'Source',
        'USAClassLevel', 'none'][1 + grouping(Year, Source, USAClassLevel)] AS Slicers,
    Year, Source, USAClassLevel, count(*) AS TotalRecalls, count(*) FILTER (Source IN ('FDA', 'FSIS')) AS USARecalls,
    count(*) FILTER (Source = 'FDA') AS FDARecalls, count(*) FILTER (Source = 'FSIS') AS FSISRecalls,
    count(*) FILTER (Source = 'RASFF') AS EURecalls, count(*) FILTER (USAClassLevel = 'Class I') AS ClassIRecalls,
    count(*) FILTER (USAClassLevel = 'Class II') AS ClassIIRecalls,
    count(*) FILTER (USAClassLevel = 'Class III') AS ClassIIIRecalls,
    count(*) FILTER (SeverityLevel = 'High') AS HighSeverityRecalls,
    ClassIRecalls / greatest(TotalRecalls, 1) AS ClassIShare
FROM view_recalls_analysis GROUP BY CUBE (Year, Source, USAClassLevel)
