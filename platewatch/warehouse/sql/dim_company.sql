-- uses: fda_food_rows
SELECT row_number() OVER (ORDER BY row_id)::INT AS CompanyKey, recalling_firm[1:200] AS CompanyName, city AS City,
    state AS State, coalesce(country, 'United States') AS Country, NULL::INT AS EstablishmentNumber
FROM fda_food_rows
WHERE row_id IN (SELECT min(row_id) FROM fda_food_rows WHERE recalling_firm IS NOT NULL GROUP BY recalling_firm[1:200])
