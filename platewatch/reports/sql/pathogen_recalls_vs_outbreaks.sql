-- uses: recalls_harmonized, fact_health_impact
WITH texts AS (
    SELECT year(RecallDate)::INT AS Year, lower(ReasonForRecall) AS t, 1 AS recall
    FROM recalls_harmonized WHERE Source IN ('FDA', 'FSIS')
    UNION ALL BY NAME SELECT Year, lower(Pathogen) AS t, Illnesses, Deaths FROM fact_health_impact
), agents AS (
    SELECT *,
        (SELECT arg_min(label, rule_id) FROM keyword_rules WHERE rule_set = 'pathogen' AND contains(t, keyword))
            AS Pathogen
    FROM texts
)
SELECT Year, Pathogen, count(recall) AS RecallCount, count(Illnesses) AS OutbreakCount,
    coalesce(sum(Illnesses), 0)::BIGINT AS TotalIllnesses, coalesce(sum(Deaths), 0)::BIGINT AS TotalDeaths
FROM agents WHERE Pathogen IS NOT NULL AND Year BETWEEN 2012 AND 2026 GROUP BY ALL
