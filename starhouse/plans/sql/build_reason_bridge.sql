WITH {star}
SELECT reason_group_key, reason_key FROM bridge
