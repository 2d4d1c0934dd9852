-- uses: yearly_summary_build
SELECT RecallCategory, count(*) AS SummaryRows, sum(RecallCount)::BIGINT AS RecallCount
FROM yearly_summary_build GROUP BY RecallCategory
