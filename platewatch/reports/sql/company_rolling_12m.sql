-- uses: recalls_fda
WITH dated AS (SELECT * FROM recalls_fda WHERE year(RecallDate) BETWEEN 2012 AND 2026)
SELECT d.Firm, d.RecallDate, count(*) FILTER (r.RecallDate = d.RecallDate) AS Recalls, count(*) AS Rolling12M,
    count(*) FILTER (Classification = 'Class I') AS Rolling12MClassI
FROM (SELECT DISTINCT Firm, RecallDate FROM dated) d
    JOIN dated r ON r.Firm = d.Firm AND r.RecallDate > d.RecallDate - INTERVAL 1 YEAR AND r.RecallDate <= d.RecallDate
GROUP BY d.Firm, d.RecallDate
