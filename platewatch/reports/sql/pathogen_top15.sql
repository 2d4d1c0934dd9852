-- uses: fact_health_impact
SELECT row_number() OVER (ORDER BY sum(Illnesses) DESC, Pathogen)::INT AS Position, Pathogen, count(*) AS OutbreakCount,
    sum(COLUMNS('(Illnesses|Hospitalizations|Deaths)'))::BIGINT AS "Total\1"
FROM fact_health_impact WHERE Pathogen IS NOT NULL GROUP BY Pathogen ORDER BY 1 LIMIT 15
