-- The new EU export with placeholders as null and each row's day.
SELECT row_id, nullif(nullif(nullif(COLUMNS(* EXCLUDE row_id), ''), 'None'), 'nan'),
    CASE WHEN date_text SIMILAR TO '\d\d-\d\d-\d{4} \d\d:\d\d:\d\d' AND date_text NOT LIKE '%-0000 %'
        THEN try_strptime(date_text, '%d-%m-%Y %H:%M:%S')::DATE END AS notified
FROM rasff_current
