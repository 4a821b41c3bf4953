WITH known AS (
    SELECT * FROM notice_feed
    WHERE landed_at <= (SELECT min(landed_at) + INTERVAL 180 DAY FROM notice_feed) AND eviction_id IS NOT NULL
)
SELECT eviction_id, raw_id, updated_at, landed_at, neighborhood FROM (
    SELECT *, row_number() OVER (PARTITION BY eviction_id
                                 ORDER BY landed_at DESC, updated_at DESC, raw_id DESC) AS rn FROM known)
WHERE rn = 1
