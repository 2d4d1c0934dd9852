WITH cells AS (
    SELECT line_no, 2011 + cell[2:]::INT AS Year, split_part(content, '.', 1)::BIGINT AS whole, content::DOUBLE AS exact
    FROM (UNPIVOT fsis_sheets ON COLUMNS('^c\d+$') INTO NAME cell VALUE content)
    WHERE file_name = 'species_by_year.csv' AND content SIMILAR TO '\d{1,18}(\.\d+)?'
), layout AS (
    SELECT *, unnest(range(2012, 2025))::INT AS Year
    FROM (VALUES (3, 'Beef'), (4, 'Mixed'), (5, 'Pork/Swine'), (6, 'Poultry/Chicken/Egg Products'),
        (7, 'Lamb/Sheep/Ovine/Goat'), (8, 'Siluriformes (Fish)'), (9, 'Turkey')) AS lines(line_no, Species)
)
SELECT row_number() OVER (ORDER BY l.Year, l.line_no)::INT AS FsisSpeciesKey, l.Year, Species,
    coalesce(counts.whole, 0) AS RecallCount, pounds.whole AS PoundsRecalled
FROM layout l
    LEFT JOIN cells counts ON counts.Year = l.Year AND counts.line_no = l.line_no
    LEFT JOIN cells pounds ON pounds.Year = l.Year AND pounds.line_no = l.line_no + 10 AND pounds.exact > 0
