-- uses: species_by_year
SELECT if(Year IS NULL, 'species', 'year') AS Breakdown, coalesce(Species, Year::VARCHAR) AS Value,
    sum(RecallCount)::BIGINT AS RecallCount, coalesce(sum(PoundsRecalled), 0)::BIGINT AS PoundsRecalled
FROM species_by_year GROUP BY GROUPING SETS (Species, Year)
