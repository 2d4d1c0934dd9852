-- uses: recalls_harmonized, fact_health_impact, adverse_events
WITH loaded AS (
    SELECT Source AS name FROM recalls_harmonized
    UNION ALL SELECT 'CDC' FROM fact_health_impact
    UNION ALL SELECT 'CAERS' FROM adverse_events
), expectations(Source, Expected) AS (
    VALUES ('FDA', 28000::BIGINT), ('FSIS', 1000), ('RASFF', 56000), ('UK_FSA', 1000), ('CDC', 27000), ('CAERS', 108000)
)
SELECT Source, Expected, count(name) AS Actual, Actual / Expected AS Ratio,
    CASE WHEN Ratio < 0.5 THEN 'LOW' WHEN Ratio > 2 THEN 'HIGH' ELSE 'OK' END AS Status
FROM expectations LEFT JOIN loaded ON name = Source GROUP BY Source, Expected
