-- uses: view_health_impact
SELECT * FROM view_health_impact ORDER BY Year DESC NULLS LAST, Month DESC, HealthImpactKey LIMIT 10
