-- uses: recalls_in_feed_order, rasff_severity
WITH members AS (
    SELECT Source, if(Source = 'RASFF', coalesce(Classification, 'unknown'), Classification) AS class,
        if(Source = 'RASFF', coalesce(RiskDecision, 'unknown'), NULL) AS risk, min(RecallKey) AS first_row
    FROM recalls_in_feed_order GROUP BY ALL
), scored AS (
    SELECT m.*,
        CASE WHEN Source = 'FSIS' AND class IN ('1', '2', '3') THEN 'Class ' || repeat('I', class::INT)
            WHEN Source IN ('FDA', 'FSIS') THEN class END AS us_level,
        CASE Source WHEN 'RASFF' THEN s.SeverityScore
            WHEN 'UK_FSA'
                THEN MAP {'Food Alert For Action': 10, 'Product Recall': 9, 'Allergy Alert': 8, 'Alert': 5}[class]
            ELSE coalesce(MAP {'Class I': 10, 'Class II': 5, 'Class III': 2}[us_level], 0) END AS points
    FROM members m LEFT JOIN rasff_severity s ON s.Classification = class AND s.RiskDecision = risk
    WHERE class IS NOT NULL
)
SELECT row_number() OVER (ORDER BY first_row)::INT AS ClassificationKey,
    concat_ws('|', Source, class, risk) AS NaturalKey, Source, class AS OriginalClassification,
    us_level AS USAClassLevel,
    CASE WHEN Source IN ('FDA', 'FSIS') THEN NULL
        WHEN class IN ('alert', 'border rejection') THEN class || ' notification'
        WHEN class IN ('information for attention', 'information for follow-up')
            THEN replace(class, 'information', 'information notification')
        ELSE class END AS NotificationType,
    nullif(risk, 'unknown') AS RiskDecision,
    CASE WHEN points >= 8 THEN 'High' WHEN points >= 4 THEN 'Medium' WHEN points >= 2 THEN 'Low' ELSE 'Unknown' END
        AS SeverityLevel,
    points AS SeverityScore, NULL::BOOLEAN AS IsPublicHealthAlert
FROM scored
