-- uses: recalls_in_feed_order
SELECT Feed, RowId, Source, RecallID, EventID, RecallDate, Country, State, OriginCountry, Classification, RiskDecision,
    ProductText, Firm, ReasonForRecall, DistributionScope, ActionTaken
FROM recalls_in_feed_order
