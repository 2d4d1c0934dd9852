-- uses: view_recalls_analysis
SELECT Source, ProductType, sum(n)::BIGINT AS Recalls, count(*) AS ActiveYears, avg(n / 12) AS AvgMonthlyRecalls
FROM (SELECT Source, ProductType, Year, count(*) AS n FROM view_recalls_analysis WHERE Year IS NOT NULL GROUP BY ALL)
GROUP BY ALL
