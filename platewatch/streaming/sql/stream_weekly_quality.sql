-- uses: recall_dates_parsed
SELECT date_trunc('week', landed_at)::DATE AS WeekStart, count(*) AS Records,
    count(*) FILTER (coalesce(recall_number, '') IN ('', 'None', 'nan')) AS MissingNumbers,
    count(*) - count(RecallDate) AS MissingDates,
    if(20 * MissingNumbers < Records AND 20 * MissingDates < Records, 'OK', 'WARNING') AS Status
FROM fda_enforcement JOIN recall_dates_parsed d ON Feed = 'fda_enforcement' AND d.RowId = row_id GROUP BY WeekStart
