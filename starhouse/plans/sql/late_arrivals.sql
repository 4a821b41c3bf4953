WITH versions AS (
    SELECT raw_id, updated_at, arg_min(struct_pack(e := eviction_id, c := created_at), landed_at) AS first, min(landed_at) AS first_landed_at, count(*) AS copies
    FROM notice_feed GROUP BY raw_id, updated_at
)
SELECT raw_id, updated_at, first.e AS eviction_id, first_landed_at,
       date_diff('day', CAST(updated_at AS DATE), CAST(first_landed_at AS DATE))::INT AS lag_days, copies::BIGINT AS copies
FROM versions
WHERE first_landed_at > (SELECT min(landed_at) FROM notice_feed)
  AND date_diff('day', CAST(updated_at AS DATE), CAST(first_landed_at AS DATE)) > 31
  AND date_diff('day', CAST(first.c AS DATE), CAST(first_landed_at AS DATE)) > 31
