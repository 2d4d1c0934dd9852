-- uses: gold_table_sizes
SELECT TableName, 'published' AS Status, RowCount FROM gold_table_sizes WHERE TableName <> 'fact_yearly_summary'
UNION ALL SELECT 'fact_yearly_summary', 'skipped', NULL
