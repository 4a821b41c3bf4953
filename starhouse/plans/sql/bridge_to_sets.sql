WITH {star}
SELECT reason_group_key, list(reason_key ORDER BY reason_key) AS rk_array FROM bridge GROUP BY reason_group_key
