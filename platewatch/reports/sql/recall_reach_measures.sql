-- uses: view_recalls_analysis
WITH recalls AS (
    SELECT unnest([Year::VARCHAR, 'Total']) AS p, State, ProductCategory, CompanyName FROM view_recalls_analysis
), states AS (
    SELECT p, State, count(*) AS n FROM recalls WHERE State IS NOT NULL GROUP BY ALL
), categories AS (
    SELECT p, ProductCategory, count(*) AS n FROM recalls WHERE ProductCategory IS NOT NULL GROUP BY ALL
), companies AS (
    SELECT p, CompanyName, count(*) AS n FROM recalls WHERE CompanyName IS NOT NULL GROUP BY ALL
)
SELECT Period,
    (SELECT count(*) FROM states WHERE p = Period) AS StatesWithRecalls,
    (SELECT max(n) FROM states WHERE p = Period) AS TopStateRecalls,
    (SELECT count(*) FROM categories WHERE p = Period) AS CategoriesAffected,
    (SELECT first(ProductCategory ORDER BY n DESC, ProductCategory) FROM categories WHERE p = Period) AS TopCategory,
    (SELECT count(*) FROM companies WHERE p = Period) AS CompaniesWithRecalls,
    (SELECT count(*) FROM companies WHERE p = Period AND n > 1) AS RepeatOffenders
FROM (SELECT p AS Period FROM recalls WHERE p IS NOT NULL UNION SELECT 'Total')
