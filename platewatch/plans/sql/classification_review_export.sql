-- uses: fact_recalls
SELECT regexp_replace(RecallID, '[^\t\n\r\x20-\x{10FFFF}]', '', 'g') AS RecallID, Source, RecallCategory, RecallGroup,
    RecallSubgroup, regexp_replace(ReasonForRecall, '[^\t\n\r\x20-\x{10FFFF}]', '', 'g') AS ReasonForRecall
FROM fact_recalls
