-- Neighborhoods keyed by official name in binary order, plus the unknown member.
SELECT (row_number() OVER (ORDER BY acs_name))::INT AS neighborhood_key, acs_name AS neighborhood,
       db_name AS neighborhood_alt_name,
       TRY_CAST(trim(population) AS INT) AS population,
       TRY_CAST(trim(households) AS INT) AS households,
       TRY_CAST(trim(median_household_income) AS DECIMAL(20, 6)) AS median_household_income
FROM neighborhood_census
UNION ALL
SELECT -1, 'Unknown', NULL, NULL, NULL, NULL
