WITH {star},
masks AS (
    SELECT s.eviction_id, coalesce(sum(1 << greatest(r.reason_key - 1, 0)) FILTER (r.reason_key > 0), 0)::INT AS mask
    FROM notice_sets s LEFT JOIN reason_names r ON list_contains(string_split(s.concat_reason, '|'), r.reason_code)
    GROUP BY ALL
),
counts AS (SELECT mask, count(*) AS alone FROM masks GROUP BY mask),
parts AS (SELECT DISTINCT p.i::INT AS part FROM range(1, 524288) p(i) JOIN counts c ON c.mask & p.i = p.i),
citing AS (SELECT part, sum(alone) AS notices FROM parts JOIN counts ON mask & part = part GROUP BY part)
SELECT (SELECT string_agg(reason_code, '|' ORDER BY reason_key) FROM reason_names WHERE reason_key > 0 AND part & (1 << greatest(reason_key - 1, 0)) <> 0) AS reasons,
       bit_count(part)::INT AS size, notices::BIGINT AS notices, coalesce(alone, 0)::BIGINT AS alone,
       notices / (SELECT count(*) FROM masks) AS share
FROM citing LEFT JOIN counts ON mask = part
WHERE notices * 1000 >= (SELECT count(*) FROM masks)
