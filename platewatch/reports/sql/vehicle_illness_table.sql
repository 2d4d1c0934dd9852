-- uses: fact_health_impact
SELECT rank() OVER (ORDER BY sum(Illnesses) DESC) AS Position, FoodVehicle, count(*) AS OutbreakCount,
    sum(Illnesses)::BIGINT AS TotalIllnesses
FROM fact_health_impact WHERE FoodVehicle IS NOT NULL GROUP BY FoodVehicle
