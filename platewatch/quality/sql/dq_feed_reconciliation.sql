-- uses: rasff_hist_dated, rasff_current_dated, outbreak_snapshots
WITH outcomes(Feed, Outcome) AS (
    SELECT 'fda_enforcement', if(product_type = 'Food', 'kept', 'not_food') FROM fda_enforcement
    UNION ALL SELECT 'fsis_recalls', CASE WHEN langcode IS DISTINCT FROM 'English' THEN 'not_english'
        WHEN recall_type = 'Public Health Alert' THEN 'health_alert' ELSE 'kept' END FROM fsis_recalls
    UNION ALL SELECT 'rasff_hist', CASE WHEN notified IS NULL THEN 'bad_date'
        WHEN year(notified) NOT BETWEEN 2012 AND 2020 THEN 'outside_period'
        WHEN lower(product_type) = 'food' THEN 'kept' ELSE 'not_food' END FROM rasff_hist_dated
    UNION ALL SELECT 'rasff_current', CASE WHEN notified IS NULL THEN 'bad_date'
        WHEN year(notified) < 2021 THEN 'outside_period'
        WHEN lower(product_type) = 'food' THEN 'kept' ELSE 'not_food' END FROM rasff_current_dated
    UNION ALL SELECT 'uk_alerts', 'kept' FROM uk_alerts
    UNION ALL SELECT 'cdc_outbreaks', CASE
        WHEN row_id NOT IN (SELECT row_id FROM outbreak_snapshots WHERE age = 1) THEN 'other_file'
        WHEN primary_mode = 'Food' THEN 'kept' ELSE 'not_food' END FROM cdc_outbreaks
    UNION ALL SELECT 'adverse_reports', CASE WHEN coalesce(len(products), 0) = 0 THEN 'no_product'
        WHEN products[1].industry_name LIKE '%Cosmetic%' THEN 'cosmetic' ELSE 'kept' END FROM adverse_reports
)
SELECT Feed, Outcome, count(*) AS RowCount FROM outcomes GROUP BY ALL
