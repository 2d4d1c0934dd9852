-- uses: calendar_recalls
SELECT coalesce(r.Source, 'All') AS Source, coalesce(Year::VARCHAR, 'Total') AS Period, count(*) AS RecallRows,
    count(DISTINCT (r.Source, RecallID)) FILTER (RecallID IS NOT NULL) AS DistinctRecalls,
    count(DISTINCT (r.Source, ProductText)) FILTER (ProductText IS NOT NULL) AS DistinctProducts
FROM calendar_recalls r GROUP BY CUBE (r.Source, Year) HAVING count(*) > 0
