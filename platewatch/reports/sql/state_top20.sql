-- uses: view_recalls_analysis
SELECT row_number() OVER (ORDER BY count(*) DESC, State)::INT AS Position, State, Country, count(*) AS RecallCount,
    count(*) FILTER (USAClassLevel = 'Class I') AS ClassI_Count
FROM view_recalls_analysis WHERE State IS NOT NULL GROUP BY State, Country ORDER BY 1 LIMIT 20
