-- uses: fact_health_impact, dim_date
SELECT h.* EXCLUDE DateKey, Quarter, MonthName, WeekOfYear FROM fact_health_impact h LEFT JOIN dim_date USING (DateKey)
