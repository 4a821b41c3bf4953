WITH first_snap AS (SELECT min(landed_at) AS t FROM notice_feed),
base_current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY eviction_id ORDER BY updated_at DESC, raw_id DESC, landed_at DESC) AS rn
        FROM notice_feed WHERE eviction_id IS NOT NULL AND landed_at = (SELECT t FROM first_snap))
    WHERE rn = 1
),
triples AS (
    SELECT DISTINCT coalesce(city, 'Unknown') AS city, coalesce(state, 'Unknown') AS state,
           coalesce(zip, 'Unknown') AS zip_code, landed_at = (SELECT t FROM first_snap) AS in_base
    FROM notice_feed
),
base AS (
    SELECT (row_number() OVER (ORDER BY city, state, zip_code))::INT AS location_key, city, state, zip_code
    FROM (SELECT DISTINCT coalesce(city, 'Unknown') AS city, coalesce(state, 'Unknown') AS state,
                 coalesce(zip, 'Unknown') AS zip_code FROM base_current)
    WHERE NOT (city = 'Unknown' AND state = 'Unknown' AND zip_code = 'Unknown')
),
fresh AS (
    SELECT DISTINCT city, state, zip_code FROM triples t
    WHERE NOT in_base AND NOT (city = 'Unknown' AND state = 'Unknown' AND zip_code = 'Unknown')
      AND NOT EXISTS (SELECT 1 FROM base b WHERE b.city = t.city AND b.state = t.state AND b.zip_code = t.zip_code)
)
SELECT * FROM base
UNION ALL SELECT -1, 'Unknown', 'Unknown', 'Unknown'
UNION ALL SELECT ((SELECT coalesce(max(location_key), 0) FROM base)
                  + row_number() OVER (ORDER BY city, state, zip_code))::INT, city, state, zip_code FROM fresh
