-- uses: fact_health_impact
SELECT Setting, list(Illnesses ORDER BY Illnesses) AS Sizes FROM fact_health_impact WHERE Setting IS NOT NULL GROUP BY 1
