-- uses: recalls_harmonized
WITH in_eu_feed AS (
    SELECT DISTINCT unnest([Country, OriginCountry]) AS name FROM recalls_harmonized WHERE Source = 'RASFF'
), countries AS (
    SELECT name FROM in_eu_feed
    UNION SELECT Country FROM recalls_harmonized WHERE Source = 'UK_FSA'
    UNION SELECT OriginCountry FROM recalls_harmonized WHERE Source = 'FDA' AND OriginCountry <> 'United States'
), members AS (
    SELECT 1 AS tier, min(RowId) AS first_row, 'USA|' || State AS NaturalKey, 'United States' AS Country,
        'USA' AS CountryCode, State, 'USA' AS Region
    FROM recalls_harmonized WHERE State IS NOT NULL GROUP BY State
    UNION ALL SELECT 2, 0, 'USA|', 'United States', 'USA', NULL, 'USA'
    UNION ALL SELECT 3, 0, name, name,
        CASE WHEN name IN (SELECT Country FROM recalls_harmonized WHERE Source = 'UK_FSA' EXCEPT FROM in_eu_feed)
            THEN 'GBR' END,
        NULL,
        coalesce((SELECT arg_min(mapped, entry_id) FROM code_maps WHERE map_name = 'region' AND code = name), 'Other')
    FROM countries WHERE name IS NOT NULL
)
SELECT row_number() OVER (ORDER BY tier, first_row, Country)::INT AS GeographyKey, * EXCLUDE (tier, first_row),
    Region = 'EU' AS IsEUMember, Region = 'EFTA' AS IsEFTA
FROM members
