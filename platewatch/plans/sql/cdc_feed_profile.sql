-- uses: cdc_snapshot_export
SELECT coalesce(onset_year, 'Total') AS Period, count(*) AS Records, min(onset_year)::INT AS MinYear,
    max(onset_year)::INT AS MaxYear, count(DISTINCT state) AS States,
    floor(coalesce(sum(illnesses), 0))::BIGINT AS Illnesses,
    floor(coalesce(sum(hospitalizations), 0))::BIGINT AS Hospitalizations,
    floor(coalesce(sum(deaths), 0))::BIGINT AS Deaths
FROM (
    SELECT onset_year, state, try_cast(
        regexp_extract(COLUMNS('illnesses|hospitalizations|deaths'), '^\d{1,9}(\.\d+)?$') AS DECIMAL(30, 18))
    FROM cdc_snapshot_export
)
GROUP BY ROLLUP (onset_year)
