WITH {star}
SELECT g.reason_group_key, g.concat_reason,
       (SELECT list(reason_key ORDER BY reason_key) FROM bridge b WHERE b.reason_group_key = g.reason_group_key)
           AS reason_keys,
       (SELECT count(*) FROM notice_sets s WHERE s.concat_reason = g.concat_reason)::BIGINT AS notices
FROM reason_groups g
