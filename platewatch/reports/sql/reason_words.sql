-- Every occurrence of a word in a reason.
-- uses: recalls_in_feed_order
SELECT RecallKey, Source, unnest(regexp_extract_all(lower(ReasonForRecall), '[\pL\p{Nd}]+')) AS Word
FROM recalls_in_feed_order
