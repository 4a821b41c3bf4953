WITH {star},
names AS (
    SELECT n.neighborhood AS raw_value, count(*) AS notices,
           trim(regexp_replace(upper(n.neighborhood), '[\s\x{A0}]+', ' ', 'g')) AS name
    FROM current_notices n JOIN fact_evictions f ON f.eviction_key = n.eviction_id
    WHERE f.neighborhood_key = -1 AND n.neighborhood IS NOT NULL GROUP BY 1
),
members AS (
    SELECT neighborhood, trim(regexp_replace(upper(unnest([neighborhood, neighborhood_alt_name])), '[\s\x{A0}]+', ' ', 'g')) AS known
    FROM dim_neighborhood WHERE neighborhood_key > 0
),
near AS (
    SELECT raw_value, neighborhood, min(levenshtein(name, known))::INT AS distance
    FROM names JOIN members ON levenshtein(name, known) * 3 <= length(name) GROUP BY ALL
),
best AS (SELECT * FROM near QUALIFY distance = min(distance) OVER (PARTITION BY raw_value))
SELECT raw_value, neighborhood AS suggestion, distance, notices::BIGINT AS notices FROM names LEFT JOIN best USING (raw_value)
