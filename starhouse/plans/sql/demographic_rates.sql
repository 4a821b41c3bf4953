WITH {star},
areas AS (
    SELECT d.neighborhood_key, d.median_household_income AS m, coalesce(d.households, 0) AS hh,
           count(f.eviction_key) AS n
    FROM dim_neighborhood d LEFT JOIN fact_evictions f ON f.neighborhood_key = d.neighborhood_key
    WHERE d.neighborhood_key <> -1
    GROUP BY d.neighborhood_key, d.median_household_income, d.households
)
SELECT CASE WHEN m IS NULL THEN 'Unknown' WHEN m < 0 THEN '(,0)' WHEN m < 50000 THEN '[0,50000)'
            WHEN m < 100000 THEN '[50000,100000)' WHEN m < 150000 THEN '[100000,150000)'
            ELSE '[150000,)' END AS band,
       count(*)::BIGINT AS areas, sum(n)::BIGINT AS notices, sum(hh)::BIGINT AS households,
       CASE WHEN sum(hh) = 0 THEN NULL ELSE sum(n) * 1000.0 / sum(hh) END::DOUBLE AS rate
FROM areas GROUP BY 1
