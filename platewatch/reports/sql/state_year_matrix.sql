-- uses: view_recalls_analysis
SELECT *, list_sum([*COLUMNS('^Y')])::BIGINT AS Total
FROM (
    PIVOT (SELECT State, 'Y' || Year AS name FROM view_recalls_analysis WHERE State IS NOT NULL AND Year IS NOT NULL)
    ON name IN ('Y2012', 'Y2013', 'Y2014', 'Y2015', 'Y2016', 'Y2017', 'Y2018', 'Y2019', 'Y2020', 'Y2021', 'Y2022',
        'Y2023', 'Y2024', 'Y2025', 'Y2026')
    USING count(*)
)
