-- uses: recall_reasons_classified
SELECT Level, Value, count(*) AS n, (SELECT count(*) FROM recall_reasons_classified) AS everything
FROM (
    SELECT unnest(['Category', 'Group', 'Subgroup']) AS Level,
        unnest([RecallCategory, RecallGroup, RecallSubgroup]) AS Value
    FROM recall_reasons_classified
)
WHERE Value IS NOT NULL GROUP BY Level, Value
