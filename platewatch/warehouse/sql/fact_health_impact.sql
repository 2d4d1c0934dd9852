-- uses: outbreak_snapshots
WITH food AS (
    SELECT row_number() OVER (ORDER BY row_id) AS n,
        nullif(nullif(nullif(COLUMNS(* EXCLUDE (row_id, age)), ''), 'None'), 'nan')
    FROM outbreak_snapshots WHERE age = 1 AND primary_mode = 'Food'
)
SELECT n AS HealthImpactKey, coalesce(cdcid, 'CDC-' || n) AS OutbreakID,
    CASE WHEN onset_year SIMILAR TO '\d{4}' THEN onset_year::INT END AS Year,
    CASE WHEN onset_month SIMILAR TO '\d{1,2}' THEN onset_month::INT ELSE 1 END AS Month,
    Year * 10000 + Month * 100 + 1 AS DateKey, state AS State,
    concat('0', regexp_extract(illnesses, '^(\d{1,9})(\.\d+)?$', 1))::INT AS Illnesses,
    concat('0', regexp_extract(hospitalizations, '^(\d{1,9})(\.\d+)?$', 1))::INT AS Hospitalizations,
    concat('0', regexp_extract(deaths, '^(\d{1,9})(\.\d+)?$', 1))::INT AS Deaths,
    etiology[1:200] AS Pathogen, serotype_or_genotype[1:200] AS Serotype, food_vehicle[1:200] AS FoodVehicle,
    ifsac_category[1:200] AS IFSACCategory, setting[1:200] AS Setting, primary_mode AS PrimaryMode
FROM food
