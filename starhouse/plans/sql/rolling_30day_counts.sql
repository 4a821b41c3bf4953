WITH {star},
per_day AS (
    SELECT d.district, f.file_day AS date, count(*) AS n
    FROM fact_months f JOIN dim_district d ON d.district_key = f.district_key
    GROUP BY d.district, f.file_day
)
SELECT a.district, a.date, a.n::BIGINT AS day_notices, sum(b.n)::BIGINT AS rolling_30d
FROM per_day a JOIN per_day b ON b.district = a.district AND b.date BETWEEN a.date - 29 AND a.date
GROUP BY a.district, a.date, a.n
