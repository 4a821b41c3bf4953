WITH {star},
per_year AS (
    SELECT d.district, year(f.file_day)::INT AS year, count(*) AS notices
    FROM fact_months f JOIN dim_district d ON d.district_key = f.district_key
    GROUP BY d.district, year(f.file_day)
),
spans AS (SELECT district, min(year) AS y0, max(year) AS y1 FROM per_year GROUP BY district),
years AS (SELECT district, unnest(range(y0, y1 + 1))::INT AS year FROM spans),
filled AS (
    SELECT y.district, y.year, coalesce(p.notices, 0)::BIGINT AS notices
    FROM years y LEFT JOIN per_year p ON p.district = y.district AND p.year = y.year
)
SELECT district, year, notices,
       lag(notices) OVER (PARTITION BY district ORDER BY year) AS prev_notices,
       CASE WHEN lag(notices) OVER (PARTITION BY district ORDER BY year) = 0 THEN NULL
            ELSE (notices - lag(notices) OVER (PARTITION BY district ORDER BY year))
                 / lag(notices) OVER (PARTITION BY district ORDER BY year) END::DOUBLE AS change
FROM filled
