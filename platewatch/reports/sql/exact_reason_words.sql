-- uses: reason_words
SELECT Source, Word, count(*) AS Occurrences, sum(count(*)) OVER (PARTITION BY Source)::BIGINT AS TotalWords
FROM reason_words GROUP BY Source, Word
