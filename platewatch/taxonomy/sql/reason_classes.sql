-- Each distinct reason's class, once with keywords anywhere and once with hazard keywords as whole words.
-- uses: recalls_harmonized, reason_rule_hits
WITH winners AS (
    SELECT r.ReasonForRecall, whole_words, lower(r.ReasonForRecall) AS t,
        arg_min(label, rule_id) FILTER (rule_set = 'pathogen') AS pathogen,
        arg_min(label, rule_id) FILTER (rule_set = 'allergen') AS allergen,
        arg_min(label, rule_id) FILTER (rule_set = 'chemical') AS chemical,
        arg_min(label, rule_id) FILTER (rule_set = 'foreign_object') AS foreign_object,
        arg_min(label, rule_id) FILTER (rule_set = 'process') AS process,
        bool_or(rule_set IN ('undeclared', 'labeling')) AS label_fault, bool_or(rule_set = 'microbial') AS microbial
    FROM (SELECT DISTINCT ReasonForRecall, unnest([false, true]) AS whole_words FROM recalls_harmonized) r
        LEFT JOIN reason_rule_hits h ON h.ReasonForRecall = r.ReasonForRecall
            AND (is_word OR NOT whole_words OR rule_set IN ('undeclared', 'labeling', 'microbial'))
    GROUP BY ALL
), decided AS (
    SELECT *, CASE
        WHEN pathogen IS NOT NULL THEN ['Biological Contamination', pathogen]
        WHEN allergen IS NOT NULL AND (label_fault OR regexp_matches(t, 'label|allerg')) THEN ['Allergens', allergen]
        WHEN chemical IS NOT NULL THEN ['Chemical Contamination', chemical]
        WHEN foreign_object IS NOT NULL THEN ['Foreign Objects', foreign_object]
        WHEN regexp_matches(t, 'fd&c|artificial color') OR t LIKE '%undeclared%' AND regexp_matches(t, 'colou?r|dye')
            THEN ['Undeclared Food Colors']
        WHEN process IS NOT NULL THEN [process, NULL, 'Process Issue']
        WHEN label_fault THEN ['Allergens']
        WHEN microbial THEN ['Biological Contamination']
        ELSE ['Other', 'Other', 'Other'] END AS outcome
    FROM winners
)
SELECT ReasonForRecall, whole_words, coalesce(outcome[3], 'Product Contaminant') AS RecallCategory,
    outcome[1] AS RecallGroup,
    CASE WHEN t IS NOT NULL THEN coalesce(outcome[2], outcome[1] || ' - Other') END AS RecallSubgroup
FROM decided
