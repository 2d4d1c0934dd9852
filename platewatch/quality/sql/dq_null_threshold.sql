-- uses: fact_recalls
SELECT *, 100 * Missing / greatest(TotalRows, 1) AS MissingPct, if(MissingPct < 5, 'OK', 'WARNING') AS Status
FROM (
    SELECT unnest(['RecallID', 'RecallDate', 'Source', 'GeographyKey', 'ClassificationKey']) AS ColumnName,
        count(*) AS TotalRows,
        count(*) - unnest([count(nullif(RecallID, 'None')), count(RecallDate), count(Source), count(GeographyKey),
                           count(ClassificationKey)]) AS Missing
    FROM fact_recalls
)
