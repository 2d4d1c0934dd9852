-- uses: adverse_events
SELECT Year, Month, ProductType, count(DISTINCT ReportNumber) AS Reports,
    count(DISTINCT ReportNumber) FILTER (HasHospitalization) AS Hospitalizations,
    count(DISTINCT ReportNumber) FILTER (HasDeath) AS Deaths
FROM adverse_events WHERE ReportNumber IS NOT NULL AND DateKey IS NOT NULL GROUP BY ALL
