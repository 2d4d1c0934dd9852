-- uses: recalls_harmonized, reason_classes
SELECT Feed, r.RowId, RecallCategory, RecallGroup, RecallSubgroup
FROM recalls_harmonized r JOIN reason_classes c ON c.ReasonForRecall IS NOT DISTINCT FROM r.ReasonForRecall
WHERE NOT whole_words
