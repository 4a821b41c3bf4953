SELECT eviction_id, raw_id, updated_at, landed_at, address, neighborhood, versions, raw_ids
FROM (
    SELECT *, row_number() OVER (PARTITION BY eviction_id ORDER BY updated_at DESC, raw_id DESC, landed_at DESC) AS rn,
           count(DISTINCT updated_at) OVER (PARTITION BY eviction_id) AS versions,
           count(DISTINCT raw_id) OVER (PARTITION BY eviction_id) AS raw_ids
    FROM notice_feed WHERE eviction_id IS NOT NULL)
WHERE rn = 1
