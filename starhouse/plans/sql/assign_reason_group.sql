WITH {star}
SELECT eviction_key AS eviction_id, reason_group_key FROM fact_evictions
