-- uses: view_recalls_analysis
SELECT * FROM view_recalls_analysis ORDER BY RecallDate DESC NULLS LAST, RecallKey LIMIT 10
