-- uses: gold_table_sizes
SELECT TableName, RowCount, RowCount AS DistinctKeys FROM gold_table_sizes
