WITH {star},
per_district AS (SELECT district_key, count(*) AS total FROM fact_evictions GROUP BY district_key)
SELECT d.district, r.reason_desc, count(*)::BIGINT AS notices, (count(*) / any_value(p.total))::DOUBLE AS share
FROM fact_evictions f
JOIN bridge b ON b.reason_group_key = f.reason_group_key
JOIN reason_names r ON r.reason_key = b.reason_key
JOIN dim_district d ON d.district_key = f.district_key
JOIN per_district p ON p.district_key = f.district_key
GROUP BY d.district, r.reason_desc
