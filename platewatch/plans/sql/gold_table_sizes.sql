-- uses: star_schema_build, yearly_summary_build, species_by_year, adverse_events
SELECT TableName, RowCount FROM star_schema_build
UNION ALL SELECT 'fact_yearly_summary', count(*) FROM yearly_summary_build
UNION ALL SELECT 'fact_fsis_species', count(*) FROM species_by_year
UNION ALL SELECT 'fact_adverse_events', count(*) FROM adverse_events
