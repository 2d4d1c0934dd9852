-- uses: outbreak_snapshots
SELECT row_id, DATE '2026-02-02' AS snapshot_date, * EXCLUDE (row_id, file_name, age)
FROM outbreak_snapshots WHERE age = 1 AND onset_year SIMILAR TO '\d{4}' AND onset_year >= '2012'
