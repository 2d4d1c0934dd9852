-- The recalls of every calendar day, per source and overall.
-- uses: calendar_recalls, dim_date
SELECT Source, DateKey, Year, Month, count(counted) AS n
FROM (SELECT *, unnest(['FDA', 'FSIS', 'RASFF', 'UK_FSA', 'All']) AS Source FROM dim_date)
    LEFT JOIN (SELECT DateKey, unnest([Source, 'All']) AS Source, 1 AS counted FROM calendar_recalls)
        USING (DateKey, Source)
GROUP BY ALL
