SELECT strftime(d, '%Y%m%d')::INT AS DateKey, strftime(d, '%Y-%m-%d') AS Date, year(d)::INT AS Year,
    (year(d) + (month(d) >= 10)::INT)::INT AS FiscalYear, quarter(d)::INT AS Quarter,
    [2, 3, 4, 1][quarter(d)] AS FiscalQuarter, month(d)::INT AS Month, monthname(d) AS MonthName, day(d)::INT AS Day,
    isodow(d)::INT AS DayOfWeek, dayname(d) AS DayName, week(d)::INT AS WeekOfYear
FROM generate_series(DATE '2012-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days(d)
