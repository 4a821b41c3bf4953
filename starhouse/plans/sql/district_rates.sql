WITH {star}
SELECT d.district, count(f.eviction_key)::BIGINT AS notices, d.households,
       CASE WHEN d.households IS NULL OR d.households = 0 THEN NULL
            ELSE count(f.eviction_key) * 1000.0 / d.households END::DOUBLE AS rate
FROM dim_district d LEFT JOIN fact_evictions f ON f.district_key = d.district_key
GROUP BY d.district, d.households
