-- The rows of all snapshots; the newest has age 1.
SELECT *, dense_rank() OVER (ORDER BY file_name DESC) AS age
FROM cdc_outbreaks WHERE file_name GLOB 'cdc_nors_*.json' AND file_name NOT LIKE '%validation%'
