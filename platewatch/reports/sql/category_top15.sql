-- uses: view_recalls_analysis
SELECT row_number() OVER (ORDER BY count(*) DESC, ProductCategory)::INT AS Position, ProductCategory,
    count(*) AS RecallCount,
    (floor(10000 * count(*) / (SELECT count(*) FROM view_recalls_analysis) + 0.5) / 100)::DECIMAL(5, 2) AS Percentage
FROM view_recalls_analysis WHERE ProductCategory IS NOT NULL GROUP BY ProductCategory ORDER BY 1 LIMIT 15
