-- uses: daily_recalls
WITH years AS (SELECT Source, Year, sum(n)::BIGINT AS n FROM daily_recalls GROUP BY ALL)
SELECT y.Source, y.Year, y.n AS Recalls, coalesce(earlier.n, 0) AS PreviousYear,
    if(PreviousYear = 0, 0, (Recalls - PreviousYear) / PreviousYear) AS Growth,
    CASE WHEN Growth > 0 THEN '▲ Increasing' WHEN Growth < 0 THEN '▼ Decreasing' ELSE '◆ Stable' END AS Indicator
FROM years y LEFT JOIN years earlier ON earlier.Source = y.Source AND earlier.Year = y.Year - 1
