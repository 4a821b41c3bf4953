-- Districts keyed by name in binary order, plus the unknown member.
SELECT (row_number() OVER (ORDER BY district))::INT AS district_key, district,
       TRY_CAST(trim(population) AS INT) AS population,
       TRY_CAST(trim(households) AS INT) AS households,
       TRY_CAST(trim(median_age) AS DECIMAL(20, 6)) AS median_age,
       TRY_CAST(trim(perc_in_poverty) AS DECIMAL(20, 6)) AS percent_in_poverty
FROM district_census
UNION ALL
SELECT -1, 'Unknown', NULL, NULL, NULL, NULL
