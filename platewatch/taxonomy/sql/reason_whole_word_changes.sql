-- uses: recalls_harmonized, reason_classes
SELECT Feed, r.RowId, loose.RecallGroup, loose.RecallSubgroup,
    word.RecallGroup AS WordGroup, word.RecallSubgroup AS WordSubgroup
FROM recalls_harmonized r
    JOIN reason_classes loose ON loose.ReasonForRecall = r.ReasonForRecall AND NOT loose.whole_words
    JOIN reason_classes word ON word.ReasonForRecall = r.ReasonForRecall AND word.whole_words
WHERE loose.RecallGroup <> word.RecallGroup OR loose.RecallSubgroup <> word.RecallSubgroup
