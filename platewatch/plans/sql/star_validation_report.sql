-- uses: view_recalls_analysis, dq_null_threshold, dq_orphans, fact_health_impact, star_schema_build
WITH counts(Section, Item, Value) AS (
    SELECT 'source', Source, count(*) FROM view_recalls_analysis GROUP BY ALL
    UNION ALL SELECT 'valid_dates', Source, count(RecallDate) FROM view_recalls_analysis GROUP BY ALL
    UNION ALL SELECT 'class', Source || '|' || USAClassLevel, count(*) FROM view_recalls_analysis GROUP BY ALL
    UNION ALL SELECT 'year', Year || '|' || Source, count(*) FROM view_recalls_analysis GROUP BY ALL
    UNION ALL SELECT 'state', State, count(*) FROM view_recalls_analysis GROUP BY ALL
    UNION ALL SELECT 'category', ProductCategory, count(*) FROM view_recalls_analysis GROUP BY ALL
    UNION ALL SELECT 'missing', ColumnName, Missing FROM dq_null_threshold
    UNION ALL SELECT 'orphans', KeyColumn, OrphanRows FROM dq_orphans
        WHERE KeyColumn IN ('GeographyKey', 'ClassificationKey')
    UNION ALL SELECT 'health', unnest(['Outbreaks', 'Illnesses', 'Hospitalizations', 'Deaths']),
        unnest([count(*), sum(Illnesses), sum(Hospitalizations), sum(Deaths)]) FROM fact_health_impact
    UNION ALL SELECT 'size', TableName, RowCount FROM star_schema_build
)
SELECT Section, Item, coalesce(Value, 0)::BIGINT AS Value FROM counts WHERE Item IS NOT NULL
QUALIFY Section NOT IN ('state', 'category') OR row_number() OVER (PARTITION BY Section ORDER BY Value DESC, Item) <= 15
