WITH {star}
SELECT eviction_id, reason_codes, concat_reason, reason_count FROM notice_sets
