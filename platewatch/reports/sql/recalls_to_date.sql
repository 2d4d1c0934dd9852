-- uses: daily_recalls
SELECT Source, DateKey, n AS Recalls,
    sum(n) OVER (PARTITION BY Source, Year, Month ORDER BY DateKey)::BIGINT AS RecallsMTD,
    sum(n) OVER (PARTITION BY Source, Year ORDER BY DateKey)::BIGINT AS RecallsYTD
FROM daily_recalls
