-- uses: class1_alert_run
SELECT RecallNumber, true AS IsNew FROM class1_alert_run UNION ALL SELECT recall_number, false FROM notified_recalls
