WITH {star}
SELECT eviction_key,
       CASE WHEN n.file_date = date_trunc('day', n.file_date) AND n.file_date::DATE BETWEEN DATE '2027-01-01' AND DATE '2036-12-31'
            THEN strftime(n.file_date, '%Y%m%d')::INT ELSE file_date_key END AS file_date_key,
       CASE WHEN n.constraints_date = date_trunc('day', n.constraints_date) AND n.constraints_date::DATE BETWEEN DATE '2027-01-01' AND DATE '2036-12-31'
            THEN strftime(n.constraints_date, '%Y%m%d')::INT ELSE constraints_date_key END AS constraints_date_key,
       location_key, district_key, neighborhood_key, reason_group_key, street_address
FROM fact_evictions f JOIN current_notices n ON n.eviction_id = f.eviction_key
