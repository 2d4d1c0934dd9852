-- uses: taxonomy_counts
SELECT Level, Value, n AS RecallCount, 100 * n / everything AS Percentage
FROM taxonomy_counts QUALIFY row_number() OVER (PARTITION BY Level ORDER BY n DESC, Value) <= 15
