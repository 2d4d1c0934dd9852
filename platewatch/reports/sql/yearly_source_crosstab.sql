-- uses: calendar_recalls
PIVOT calendar_recalls ON Source IN ('FDA', 'FSIS', 'RASFF', 'UK_FSA') USING count(*) GROUP BY Year
