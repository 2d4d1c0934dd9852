SELECT DISTINCT recall_number AS RecallNumber, recall_number IN (FROM notified_recalls) AS IsNotified,
    (SELECT count(*) FROM notified_recalls) AS NotifiedTotal
FROM fda_enforcement WHERE recall_number NOT IN ('', 'None', 'nan')
