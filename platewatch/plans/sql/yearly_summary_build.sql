-- uses: fact_recalls
WITH counted AS (
    SELECT year(RecallDate)::INT AS Year, Source, RecallCategory, RecallGroup, RecallSubgroup,
        count(DISTINCT RecallID) AS RecallCount, NULL::BIGINT AS PoundsRecalled
    FROM fact_recalls
    WHERE RecallDate IS NOT NULL AND RecallSubgroup IS NOT NULL AND (Source <> 'FSIS' OR year(RecallDate) < 2022)
    GROUP BY ALL
    UNION ALL
    SELECT file_name[9:12]::INT, 'FSIS', 'Summary Only', 'Summary Only', 'Summary Only', split_part(c1, '.', 1)::BIGINT,
        try_cast(regexp_extract(c2, '^(\d{1,18})(\.\d+)?$', 1) AS BIGINT)
    FROM fsis_sheets
    WHERE file_name SIMILAR TO 'summary_202[234]\.csv' AND c1 SIMILAR TO '\d{1,18}(\.\d+)?'
        AND try_cast(c1 AS DOUBLE) > 0
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)
)
SELECT row_number() OVER (ORDER BY Year, Source, RecallCategory, RecallGroup, RecallSubgroup)::INT AS YearlySummaryKey,
    *
FROM counted QUALIFY Year BETWEEN 2012 AND 2025
