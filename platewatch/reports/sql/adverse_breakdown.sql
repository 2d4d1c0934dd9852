-- uses: adverse_events
SELECT Breakdown, Value, count(*) AS Reports
FROM (
    SELECT unnest(['industry', 'product_type', 'year', 'gender']) AS Breakdown,
        unnest([IndustryCategory, ProductType, if(Year >= 2015, Year::VARCHAR, NULL), ConsumerGender]) AS Value
    FROM adverse_events
)
WHERE Value IS NOT NULL GROUP BY Breakdown, Value
QUALIFY Breakdown <> 'industry' OR row_number() OVER (PARTITION BY Breakdown ORDER BY count(*) DESC, Value) <= 10
