-- Every date text of the US feeds with the day that it stands for.
WITH texts AS (
    SELECT unnest([recall_initiation_date, report_date]) AS written FROM fda_enforcement
    UNION SELECT open_date FROM fsis_recalls
    UNION SELECT unnest((body ->> '$..recall_initiation_date') || (body ->> '$..report_date'))
    FROM fda_pages WHERE json_valid(body)
), heads AS (
    SELECT written, written[1:10] AS head FROM texts
)
SELECT written, CASE
    WHEN head LIKE '0000%' OR head LIKE '%/0000' THEN NULL
    WHEN head SIMILAR TO '\d{8}' THEN try_strptime(head, '%Y%m%d')
    WHEN head SIMILAR TO '\d{4}-\d{1,2}-\d{1,2}' THEN try_strptime(head, '%Y-%m-%d')
    WHEN head SIMILAR TO '\d{1,2}/\d{1,2}/\d{4}'
        THEN coalesce(try_strptime(head, '%m/%d/%Y'), try_strptime(head, '%d/%m/%Y'))
    END::DATE AS reading
FROM heads
