-- uses: view_recalls_analysis
SELECT row_number() OVER (ORDER BY count(*) DESC, CompanyName)::INT AS Position, CompanyName, CompanyState AS State,
    count(*) AS RecallCount, count(*) FILTER (USAClassLevel = 'Class I') AS ClassI_Count
FROM view_recalls_analysis WHERE CompanyName IS NOT NULL GROUP BY CompanyName, CompanyState ORDER BY 1 LIMIT 15
