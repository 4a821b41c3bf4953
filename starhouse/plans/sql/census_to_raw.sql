-- Both census files with strictly typed measures, one row per area.
SELECT 'district' AS area_type, district AS area_name, NULL::VARCHAR AS alt_name,
       TRY_CAST(trim(population) AS INT) AS population,
       TRY_CAST(trim(households) AS INT) AS households,
       TRY_CAST(trim(median_age) AS DECIMAL(20, 6)) AS median_age
FROM district_census
UNION ALL
SELECT 'neighborhood', acs_name, db_name,
       TRY_CAST(trim(population) AS INT) AS population,
       TRY_CAST(trim(households) AS INT) AS households,
       TRY_CAST(trim(median_age) AS DECIMAL(20, 6)) AS median_age
FROM neighborhood_census
