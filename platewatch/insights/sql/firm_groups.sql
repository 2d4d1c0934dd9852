-- uses: recalls_fda
WITH RECURSIVE ties AS (
    SELECT DISTINCT Firm,
        unnest(['e' || EventID, 'n' || nullif(regexp_replace(lower(Firm), '[^\pL\p{Nd}]', '', 'g'), '')]) AS tie
    FROM recalls_fda WHERE Firm IS NOT NULL
), links AS (
    SELECT DISTINCT a.Firm AS here, b.Firm AS there FROM ties a JOIN ties b USING (tie)
), reachable(Firm, other) AS (
    SELECT Firm, Firm FROM ties
    UNION SELECT Firm, there FROM reachable JOIN links ON here = other
)
SELECT Firm, GroupName, count(*) OVER (PARTITION BY GroupName) AS GroupFirms,
    sum(n) OVER (PARTITION BY GroupName)::BIGINT AS GroupRecalls
FROM (SELECT Firm, min(other) AS GroupName FROM reachable GROUP BY Firm)
    JOIN (SELECT Firm, count(*) AS n FROM recalls_fda GROUP BY Firm) USING (Firm)
