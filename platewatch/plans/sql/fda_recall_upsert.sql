-- uses: page_records
WITH target AS (
    SELECT * EXCLUDE (row_id, landed_at, openfda) FROM fda_enforcement WHERE recall_number NOT IN ('', 'None', 'nan')
    QUALIFY row_id = max(row_id) OVER (PARTITION BY recall_number)
), updates AS (
    SELECT * EXCLUDE (page_id, place) FROM page_records
    QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY page_id DESC, place DESC) = 1
)
SELECT *, 'kept' AS change FROM target ANTI JOIN updates USING (recall_number)
UNION ALL SELECT *, 'inserted' FROM updates ANTI JOIN target USING (recall_number)
UNION ALL SELECT *, 'unchanged' FROM (FROM updates INTERSECT FROM target)
UNION ALL SELECT *, 'updated' FROM (FROM updates EXCEPT FROM target) SEMI JOIN target USING (recall_number)
