-- uses: recalls_harmonized, reason_rule_hits
WITH found AS (
    SELECT rule_id, rule_id = min(rule_id) OVER (PARTITION BY Feed, r.RowId, rule_set) AS won
    FROM recalls_harmonized r JOIN reason_rule_hits USING (ReasonForRecall)
)
SELECT *, CASE WHEN Hits = 0 THEN 'unused' WHEN Wins = 0 THEN 'shadowed' ELSE 'active' END AS Status
FROM (
    SELECT rule_id AS RuleId, rule_set AS RuleSet, keyword AS Keyword, count(won) AS Hits, count(*) FILTER (won) AS Wins
    FROM keyword_rules LEFT JOIN found USING (rule_id)
    WHERE rule_set NOT IN ('product_category', 'product_type') GROUP BY ALL
)
