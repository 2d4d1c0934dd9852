-- uses: reason_words
SELECT Word, count(*) AS Occurrences, count(DISTINCT RecallKey) AS Recalls FROM reason_words GROUP BY Word
