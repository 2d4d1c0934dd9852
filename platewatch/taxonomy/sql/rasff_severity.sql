-- uses: recalls_rasff
WITH entries(place, entry, score) AS (
    VALUES (1, 'alert notification', 9), (2, 'border rejection notification', 6),
        (3, 'information notification for attention', 5), (4, 'information notification for follow-up', 4),
        (5, 'non-compliance notification', 5), (6, 'alert', 9), (7, 'border rejection', 6),
        (8, 'information for attention', 5), (9, 'information for follow-up', 4),
        (10, 'information', 3), (11, 'news', 2)
), kinds AS (
    SELECT coalesce(Classification, 'unknown') AS kind, coalesce(RiskDecision, 'unknown') AS risk, count(*) AS n
    FROM recalls_rasff GROUP BY ALL
), scored AS (
    SELECT *, coalesce(
        MAP {'serious': 10, 'potentially serious': 8, 'potential risk': 5, 'not serious': 2}[lower(risk)],
        (SELECT first(score ORDER BY entry <> t, place) FROM entries WHERE contains(entry, t) OR contains(t, entry)),
        0) AS points
    FROM (SELECT *, regexp_replace(lower(kind), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS t FROM kinds)
)
SELECT kind AS Classification, risk AS RiskDecision,
    CASE WHEN points >= 8 THEN 'High' WHEN points >= 4 THEN 'Medium' WHEN points >= 2 THEN 'Low' ELSE 'Unknown' END
        AS SeverityLevel,
    points AS SeverityScore, n AS Notifications
FROM scored
