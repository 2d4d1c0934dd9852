-- uses: gold_table_sizes, view_recalls_analysis, view_health_impact
SELECT TableName AS ObjectName, 'table' AS ObjectKind, RowCount FROM gold_table_sizes
UNION ALL SELECT 'vw_recalls_analysis', 'view', count(*) FROM view_recalls_analysis
UNION ALL SELECT 'vw_health_impact_analysis', 'view', count(*) FROM view_health_impact
