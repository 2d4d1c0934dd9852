-- The old EU export with placeholders as null and each row's day.
SELECT row_id, nullif(nullif(nullif(COLUMNS(* EXCLUDE row_id), ''), 'None'), 'nan'),
    CASE WHEN regexp_matches(date_text, '^\d{4}-\d\d-\d\d') AND date_text NOT LIKE '0000%'
        THEN try_cast(date_text[1:10] AS DATE) END AS notified
FROM rasff_hist
