WITH {star}
SELECT d.neighborhood, count(f.eviction_key)::BIGINT AS notices, d.households,
       CASE WHEN d.households IS NULL OR d.households = 0 THEN NULL
            ELSE count(f.eviction_key) * 1000.0 / d.households END::DOUBLE AS rate
FROM dim_neighborhood d LEFT JOIN fact_evictions f ON f.neighborhood_key = d.neighborhood_key
GROUP BY d.neighborhood, d.households
