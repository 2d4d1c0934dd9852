-- uses: yearly_summary_build
SELECT Year, sum(if(Source = 'FDA', RecallCount, 0))::BIGINT AS FDA,
    sum(if(Source = 'FSIS', RecallCount, 0))::BIGINT AS FSIS,
    sum(if(Source = 'RASFF', RecallCount, 0))::BIGINT AS RASFF,
    sum(if(Source = 'UK_FSA', RecallCount, 0))::BIGINT AS UK_FSA, count(*) AS SummaryRows,
    count(DISTINCT RecallCategory) AS Categories
FROM yearly_summary_build GROUP BY Year
