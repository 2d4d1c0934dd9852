-- uses: recalls_in_feed_order, products_categorized
SELECT row_number() OVER (ORDER BY RecallKey)::INT AS ProductKey, Source, ProductText,
    CASE WHEN Source = 'FDA' THEN product_description[1:500]
        WHEN Source IN ('FSIS', 'UK_FSA') THEN ProductText
        WHEN regexp_matches(Product, '[^\t-\r\x85\pZ]') THEN Product[1:500]
        ELSE coalesce(Category, 'Unknown Product') END AS ProductName,
    ProductCategory, ProductType
FROM recalls_in_feed_order JOIN products_categorized USING (Feed, RowId)
WHERE RecallKey IN (SELECT min(RecallKey) FROM recalls_in_feed_order GROUP BY Source, ProductText)
