-- uses: calendar_recalls
SELECT Year, Month, MonthName, count(*) AS RecallCount FROM calendar_recalls GROUP BY ALL ORDER BY ALL DESC LIMIT 24
