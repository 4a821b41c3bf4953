-- Raw values whose lookup fell back to the unknown key, per dimension.
WITH {star},
joined AS (
    SELECT f.*, n.supervisor_district, n.neighborhood, n.file_date, n.constraints_date
    FROM fact_evictions f JOIN current_notices n ON n.eviction_id = f.eviction_key
)
SELECT 'district' AS dimension, supervisor_district AS raw_value, count(*)::BIGINT AS notices
FROM joined WHERE district_key = -1 GROUP BY supervisor_district
UNION ALL
SELECT 'neighborhood', neighborhood, count(*)::BIGINT FROM joined WHERE neighborhood_key = -1 GROUP BY neighborhood
UNION ALL
SELECT 'file_date', strftime(file_date, '%Y-%m-%d %H:%M:%S'), count(*)::BIGINT
FROM joined WHERE file_date_key = -1 GROUP BY 2
UNION ALL
SELECT 'constraints_date', strftime(constraints_date, '%Y-%m-%d %H:%M:%S'), count(*)::BIGINT
FROM joined WHERE constraints_date_key = -1 GROUP BY 2
