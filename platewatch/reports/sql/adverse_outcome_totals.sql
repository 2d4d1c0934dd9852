-- uses: adverse_events
SELECT coalesce(a.ProductType, 'All') AS ProductType, a.ProductType IS NULL AS IsTotal, count(*) AS Reports,
    count(*) FILTER (HasHospitalization) AS Hospitalizations, count(*) FILTER (HasEmergencyRoom) AS EmergencyRoom,
    count(*) FILTER (HasDeath) AS Deaths, count(*) FILTER (HasLifeThreatening) AS LifeThreatening,
    count(*) FILTER (HasDisability) AS Disabilities, count(*) FILTER (HasAllergicReaction) AS AllergicReactions,
    count(*) FILTER (HasHealthcareVisit) AS HealthcareVisits
FROM adverse_events a GROUP BY ROLLUP (a.ProductType)
