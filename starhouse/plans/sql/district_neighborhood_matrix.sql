WITH {star}
SELECT d.district, h.neighborhood, count(*)::BIGINT AS notices
FROM fact_evictions f JOIN dim_district d ON d.district_key = f.district_key
JOIN dim_neighborhood h ON h.neighborhood_key = f.neighborhood_key
GROUP BY d.district, h.neighborhood
