-- uses: recalls_in_feed_order
WITH categorized AS (
    SELECT Feed, RowId,
        CASE Source WHEN 'FSIS' THEN coalesce(Species, 'Meat/Poultry') WHEN 'RASFF' THEN Category ELSE coalesce(
            (SELECT arg_min(label, rule_id) FROM keyword_rules
             WHERE rule_set = 'product_category' AND contains(described, keyword)), 'Other') END AS ProductCategory
    FROM (SELECT *, lower(coalesce(product_description, ProductText)) AS described FROM recalls_in_feed_order)
    WHERE ProductText IS NOT NULL
)
SELECT Feed, RowId, ProductCategory, CASE WHEN t IS NULL THEN 'Unknown' ELSE coalesce(
    (SELECT arg_min(mapped, entry_id) FROM code_maps WHERE map_name = 'product_type' AND lower(code) = t),
    (SELECT arg_min(label, rule_id) FROM keyword_rules WHERE rule_set = 'product_type' AND contains(t, keyword)),
    'Other') END AS ProductType
FROM (
    SELECT *, regexp_replace(lower(ProductCategory), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS t FROM categorized
)
