WITH {star}
SELECT * FROM fact_evictions
