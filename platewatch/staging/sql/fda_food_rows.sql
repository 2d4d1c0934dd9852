-- The enforcement feed's food rows with placeholders as null.
SELECT row_id, landed_at, nullif(nullif(nullif(COLUMNS(* EXCLUDE (row_id, landed_at, openfda)), ''), 'None'), 'nan')
FROM fda_enforcement WHERE product_type = 'Food'
