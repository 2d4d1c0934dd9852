-- uses: fda_food_rows
SELECT row_number() OVER (ORDER BY LoadNumber, row_id)::INT AS CompanyKey, recalling_firm[1:200] AS CompanyName,
    city AS City, state AS State, coalesce(country, 'United States') AS Country, NULL::INT AS EstablishmentNumber,
    LoadNumber
FROM (
    SELECT *, if(landed_at < TIMESTAMP '2024-01-01', 1, 2) AS LoadNumber
    FROM fda_food_rows WHERE recalling_firm IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY recalling_firm[1:200] ORDER BY LoadNumber, row_id) = 1
)
