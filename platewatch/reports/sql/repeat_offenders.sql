-- uses: recalls_fda
SELECT Firm, count(*) AS RecallCount, count(DISTINCT RecallID) AS DistinctRecalls, count(DISTINCT EventID) AS Events,
    count(*) FILTER (Classification = 'Class I') AS ClassI_Count, min(RecallDate) AS FirstDate,
    max(RecallDate) AS LastDate
FROM recalls_fda WHERE Firm IS NOT NULL GROUP BY Firm HAVING count(*) > 1
