-- Pairs of reasons cited together, from each current notice's ordered code list.
WITH {star},
members AS (
    SELECT eviction_id, unnest(reason_codes) AS code, generate_subscripts(reason_codes, 1) AS i
    FROM notice_sets WHERE reason_count > 0
),
pairs AS (
    SELECT a.code AS reason_a, b.code AS reason_b
    FROM members a JOIN members b ON a.eviction_id = b.eviction_id AND a.i < b.i
)
SELECT reason_a, reason_b, count(*)::BIGINT AS notices,
       (count(*) / (SELECT count(*) FROM current_notices))::DOUBLE AS support
FROM pairs GROUP BY reason_a, reason_b
