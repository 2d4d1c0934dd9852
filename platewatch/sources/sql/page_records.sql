-- The numbered records of all readable pages.
-- uses: page_lists
SELECT * FROM (
    SELECT page_id, place, unnest(json_transform(item, '{
        "recall_number": "VARCHAR", "event_id": "VARCHAR", "product_type": "VARCHAR", "classification": "VARCHAR",
        "recalling_firm": "VARCHAR", "city": "VARCHAR", "state": "VARCHAR", "country": "VARCHAR",
        "product_description": "VARCHAR", "reason_for_recall": "VARCHAR", "distribution_pattern": "VARCHAR",
        "recall_initiation_date": "VARCHAR", "report_date": "VARCHAR"}'))
    FROM (SELECT page_id, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM page_lists)
    WHERE json_type(item) = 'OBJECT'
)
WHERE recall_number NOT IN ('', 'None', 'nan')
