WITH snap AS (
    SELECT * EXCLUDE (client_location), client_location.latitude AS lat, client_location.longitude AS lon
    FROM notice_feed WHERE landed_at = (SELECT min(landed_at) FROM notice_feed)
)
SELECT eviction_id, count(*)::BIGINT AS occurrences,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM snap s2
                              WHERE s2.eviction_id IS NOT DISTINCT FROM s.eviction_id))::BIGINT AS distinct_rows
FROM snap s GROUP BY eviction_id
HAVING count(*) > 1 OR eviction_id IS NULL
