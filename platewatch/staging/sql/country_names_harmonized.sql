-- Unicode lower-cases İ to i with a combining dot, which DuckDB's lower() would drop.
WITH mentions AS (
    SELECT country AS RawName FROM fda_enforcement
    UNION ALL SELECT unnest([notifying, origin]) FROM rasff_hist
    UNION ALL SELECT unnest([notifying_country, origin]) FROM rasff_current
), spellings AS (
    SELECT RawName, regexp_replace(RawName, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS t, count(*) AS Mentions
    FROM mentions WHERE RawName IS NOT NULL GROUP BY ALL
), countries AS (
    SELECT *, CASE WHEN t NOT IN ('', 'None', 'nan') THEN coalesce(
        (SELECT arg_min(mapped, entry_id) FROM code_maps WHERE map_name = 'country' AND code = upper(t)),
        CASE WHEN regexp_matches(t, '^\p{Lu}') AND regexp_matches(t, '\p{Ll}') THEN t END,
        array_to_string([if(regexp_matches(t[i - 1], '\pL'), lower(replace(t[i], 'İ', 'I' || chr(775))), upper(t[i]))
                         FOR i IN generate_series(1, length(t))], '')) END AS Country
    FROM spellings
)
SELECT RawName, Country,
    CASE WHEN Country NOT LIKE '%,%' THEN coalesce(
        (SELECT arg_min(mapped, entry_id) FROM code_maps WHERE map_name = 'region' AND code = Country), 'Other')
    END AS Region,
    Mentions
FROM countries
