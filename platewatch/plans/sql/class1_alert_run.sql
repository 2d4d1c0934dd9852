-- uses: first_page_records
SELECT recall_number AS RecallNumber, 'FDA' AS Source,
    if(product_description <> '', product_description, 'Product description not available') AS Product,
    if(reason_for_recall <> '', reason_for_recall, 'Not specified') AS Reason,
    if(recalling_firm <> '', recalling_firm, 'Not specified') AS Firm,
    if(distribution_pattern <> '', distribution_pattern, 'Not specified') AS Distribution,
    nullif(report_date, '') AS ReportDate
FROM first_page_records ANTI JOIN notified_recalls USING (recall_number)
WHERE upper(classification) = 'CLASS I'
