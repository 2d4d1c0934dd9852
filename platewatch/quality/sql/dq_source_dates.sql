-- uses: recalls_harmonized
SELECT Source, count(*) AS RecordCount, count(RecallDate) AS ValidDates, min(RecallDate) AS EarliestDate,
    max(RecallDate) AS LatestDate, (year(LatestDate) - year(EarliestDate))::INT AS YearSpan,
    count(*) FILTER (RecallDate NOT BETWEEN DATE '2012-01-01' AND DATE '2026-12-31') AS OutsideRange,
    if(OutsideRange = 0, 'OK', 'WARNING') AS Status
FROM recalls_harmonized GROUP BY Source
