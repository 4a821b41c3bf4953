WITH per_snap AS (
    SELECT landed_at, eviction_id, arg_max(updated_at, (updated_at, raw_id)) AS u
    FROM notice_feed WHERE eviction_id IS NOT NULL GROUP BY landed_at, eviction_id
),
seq AS (SELECT landed_at, row_number() OVER (ORDER BY landed_at) AS seq FROM (SELECT DISTINCT landed_at FROM notice_feed)),
marked AS (
    SELECT p.eviction_id, s.seq, p.u,
           lag(p.u) OVER w AS prev_u, lag(s.seq) OVER w AS prev_seq, lead(s.seq) OVER w AS next_seq
    FROM per_snap p JOIN seq s USING (landed_at)
    WINDOW w AS (PARTITION BY p.eviction_id ORDER BY s.seq)
)
SELECT s.landed_at,
       (SELECT count(*) FROM marked m WHERE m.seq = s.seq AND m.prev_seq IS NULL)::BIGINT AS new_ids,
       (SELECT count(*) FROM marked m WHERE m.seq = s.seq AND m.prev_seq IS NOT NULL AND m.prev_u <> m.u)::BIGINT AS changed_ids,
       (SELECT count(*) FROM marked m WHERE m.seq = s.seq AND m.prev_seq IS NOT NULL AND m.prev_u = m.u)::BIGINT AS unchanged_ids,
       (SELECT count(*) FROM marked m WHERE m.seq = s.seq - 1
           AND (m.next_seq IS NULL OR m.next_seq <> m.seq + 1))::BIGINT AS dropped_ids
FROM seq s WHERE s.seq > 1
