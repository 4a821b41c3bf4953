WITH cut AS (
    SELECT CAST(CAST(max(landed_at) AS DATE) - INTERVAL 31 DAY AS TIMESTAMP) AS cutoff FROM notice_feed
)
SELECT raw_id, eviction_id, created_at, updated_at, landed_at
FROM notice_feed, cut WHERE created_at > cutoff OR updated_at > cutoff
