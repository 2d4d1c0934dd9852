-- uses: taxonomy_counts
SELECT Level, Value, n AS Count, printf('%.1f%%', round_even(1000 * n / everything, 0) / 10) AS Percentage
FROM taxonomy_counts WHERE Level <> 'Subgroup'
