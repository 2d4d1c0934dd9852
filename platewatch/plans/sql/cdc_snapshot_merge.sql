-- uses: outbreak_snapshots
WITH outbreaks AS (
    SELECT age, cdcid, concat('0', regexp_extract(illnesses, '^(\d{1,9})(\.\d+)?$', 1))::INT AS ill,
        to_json([*COLUMNS(* EXCLUDE (row_id, file_name, age))])::VARCHAR AS content
    FROM outbreak_snapshots WHERE cdcid NOT IN ('', 'None', 'nan')
    QUALIFY row_id = min(row_id) OVER (PARTITION BY age, cdcid)
)
SELECT cdcid AS OutbreakID,
    CASE WHEN earlier.age IS NULL THEN 'inserted' WHEN later.age IS NULL THEN 'deleted'
        WHEN earlier.content = later.content THEN 'unchanged' ELSE 'updated' END AS Change,
    earlier.ill AS OldIllnesses, later.ill AS NewIllnesses
FROM (FROM outbreaks WHERE age = 2) earlier FULL JOIN (FROM outbreaks WHERE age = 1) later USING (cdcid)
