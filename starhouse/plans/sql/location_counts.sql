WITH {star}
SELECT l.location_key, l.city, l.state, l.zip_code, count(*)::BIGINT AS notices
FROM fact_evictions f JOIN dim_location l ON l.location_key = f.location_key
GROUP BY l.location_key, l.city, l.state, l.zip_code
