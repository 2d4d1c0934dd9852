-- The consumer reports about food, without the key, whose order is open.
SELECT report_number AS ReportNumber,
    CASE WHEN regexp_matches(date_created, '^\d{8}')
        AND year(try_strptime(date_created[1:8], '%Y%m%d')) BETWEEN 2012 AND 2026
        THEN date_created[1:8]::INT END AS DateKey,
    CASE WHEN regexp_matches(date_created, '(?s)^\d{4}.{4}') THEN date_created[1:4]::INT END AS Year,
    CASE WHEN regexp_matches(date_created, '(?s)^.{4}\d\d') THEN date_created[5:6]::INT END AS Month,
    products[1].industry_code AS IndustryCode, products[1].industry_name AS IndustryCategory,
    coalesce((SELECT arg_min(mapped, entry_id) FROM code_maps
              WHERE map_name = 'industry' AND code = products[1].industry_name), 'Other') AS ProductType,
    products[1].name_brand AS ProductName,
    CASE WHEN consumer.age SIMILAR TO '\d+(\.\d+)?' AND amount > 0 AND amount < 1e9 THEN floor(amount / CASE
        WHEN lower(consumer.age_unit) LIKE '%month%' THEN 12
        WHEN lower(consumer.age_unit) LIKE '%day%' THEN 365 ELSE 1 END)::INT END AS ConsumerAge,
    consumer.gender AS ConsumerGender,
    list_contains(outcomes, 'Hospitalization') IS TRUE AS HasHospitalization,
    list_contains(outcomes, 'Visited Emergency Room') IS TRUE AS HasEmergencyRoom,
    list_contains(outcomes, 'Death') IS TRUE AS HasDeath,
    list_contains(outcomes, 'Life Threatening') IS TRUE AS HasLifeThreatening,
    list_contains(outcomes, 'Disability') IS TRUE AS HasDisability,
    list_contains(outcomes, 'Allergic Reaction') IS TRUE AS HasAllergicReaction,
    list_contains(outcomes, 'Visited a Health Care Provider') IS TRUE AS HasHealthcareVisit,
    coalesce(len(reactions), 0)::INT AS ReactionCount, coalesce(len(outcomes), 0)::INT AS OutcomeCount
FROM (SELECT *, try_cast(consumer.age AS DOUBLE) AS amount FROM adverse_reports)
WHERE len(products) > 0 AND (products[1].industry_name LIKE '%Cosmetic%') IS NOT TRUE
