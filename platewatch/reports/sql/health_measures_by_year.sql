-- uses: fact_health_impact
SELECT coalesce(Year::VARCHAR, 'Total') AS Period, count(*) AS OutbreakCount,
    coalesce(sum(Illnesses), 0)::BIGINT AS TotalIllnesses,
    coalesce(sum(Hospitalizations), 0)::BIGINT AS TotalHospitalizations,
    coalesce(sum(Deaths), 0)::BIGINT AS TotalDeaths,
    if(TotalIllnesses = 0, 0, TotalHospitalizations / TotalIllnesses) AS HospitalizationRate,
    if(TotalIllnesses = 0, 0, TotalDeaths / TotalIllnesses) AS MortalityRate,
    TotalIllnesses / greatest(OutbreakCount, 1) AS AvgIllnesses
FROM fact_health_impact GROUP BY ROLLUP (Year) HAVING Year IS NOT NULL OR grouping(Year) = 1
