WITH labelled AS (
    SELECT *, [
        CASE WHEN NOT json_valid(l) THEN l
            WHEN json_type(l) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(l, '$[*]')) THEN l ->> '$[0]'
            ELSE l END
        FOR l IN list_prepend(status.label, [c.label FOR c IN coalesce(country, [])])] AS labels
    FROM uk_alerts
), texts AS (
    SELECT row_id, notation, title, alert_url, short_title, created, product_details[1].product_name AS first_product,
        labels[1] AS status_label,
        [t FOR t IN alert_types IF regexp_matches(t, '/AA|/PRIN|/FAFA')][-1] AS address,
        [p.risk_statement FOR p IN problem IF p.risk_statement NOT IN ('', 'None', 'nan')][-1] AS risk,
        array_to_string(
            [a.label FOR a IN flatten([p.allergen FOR p IN problem]) IF a.label NOT IN ('', 'None', 'nan')], ', '
        ) AS allergen_list,
        array_to_string([l FOR l IN labels[2:] IF l NOT IN ('', 'None', 'nan')], ', ') AS country_list
    FROM labelled
)
SELECT row_id AS RowId, notation AS Reference,
    CASE WHEN regexp_matches(created, '^\d{4}-\d\d-\d\d') AND created NOT LIKE '0000%'
        THEN try_cast(created[1:10] AS DATE) END AS AlertDate,
    title AS Title, coalesce(first_product, short_title) AS ProductName,
    CASE WHEN address LIKE '%/AA%' THEN 'Allergy Alert' WHEN address LIKE '%/PRIN%' THEN 'Product Recall'
        WHEN address LIKE '%/FAFA%' THEN 'Food Alert For Action' ELSE 'Alert' END AS AlertType,
    risk AS RiskStatement, allergen_list AS Allergens, coalesce(country_list, 'United Kingdom') AS Countries,
    alert_url AS Url, status_label AS Status
FROM (SELECT row_id, nullif(nullif(nullif(COLUMNS(* EXCLUDE row_id), ''), 'None'), 'nan') FROM texts)
