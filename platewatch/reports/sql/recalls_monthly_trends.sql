-- uses: calendar_recalls, recall_reasons_classified
WITH grouped AS (
    SELECT RecallGroup, Year * 12 + Month - 1 AS dated
    FROM calendar_recalls JOIN recall_reasons_classified USING (Feed, RowId)
), months AS (
    SELECT RecallGroup, unnest(range(2012 * 12, 2027 * 12)) AS m FROM (SELECT DISTINCT RecallGroup FROM grouped)
)
SELECT RecallGroup, (m // 12)::INT AS Year, (m - 12 * Year + 1)::INT AS Month, count(*) FILTER (dated = m) AS Recalls,
    count(*) FILTER (dated = m - 12) AS PreviousYear,
    if(PreviousYear = 0, 0, (Recalls - PreviousYear) / PreviousYear) AS Growth,
    count(*) FILTER (dated BETWEEN m - 11 AND m) AS Rolling12M
FROM months JOIN grouped USING (RecallGroup) GROUP BY RecallGroup, m
