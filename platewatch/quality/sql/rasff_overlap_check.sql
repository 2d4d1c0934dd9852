-- uses: rasff_hist_standardized, rasff_current_standardized
SELECT *, ['lost', 'once', 'doubled'][1 + sign(HistKept) + sign(CurrentKept)] AS Status
FROM (
    SELECT id AS Reference,
        (SELECT count(*) FROM rasff_hist n WHERE n.reference = id) AS HistRows,
        (SELECT count(*) FROM rasff_current n WHERE n.reference = id) AS CurrentRows,
        (SELECT count(*) FROM rasff_hist_standardized n WHERE n.Reference = id) AS HistKept,
        (SELECT count(*) FROM rasff_current_standardized n WHERE n.Reference = id) AS CurrentKept
    FROM (SELECT reference AS id FROM rasff_hist INTERSECT SELECT reference FROM rasff_current)
    WHERE id NOT IN ('', 'None', 'nan')
)
