-- The recalls dated within the calendar, with its attributes.
-- uses: recalls_harmonized, dim_date
SELECT * FROM recalls_harmonized JOIN dim_date d ON d.Date::DATE = RecallDate
