WITH {star}
SELECT f.year_month, h.neighborhood, count(*)::BIGINT AS notices
FROM fact_months f JOIN dim_neighborhood h ON h.neighborhood_key = f.neighborhood_key
GROUP BY f.year_month, h.neighborhood
