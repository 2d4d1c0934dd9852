-- Every pair of a distinct reason and a rule that hits it.
-- uses: recalls_harmonized
SELECT ReasonForRecall, rule_id, rule_set, label,
    regexp_matches(lower(ReasonForRecall), '(^|[^\pL\p{Nd}])' || regexp_escape(keyword) || '($|[^\pL\p{Nd}])')
        AS is_word
FROM (SELECT DISTINCT ReasonForRecall FROM recalls_harmonized)
    JOIN keyword_rules ON contains(lower(ReasonForRecall), keyword) AND rule_set NOT LIKE 'product%'
