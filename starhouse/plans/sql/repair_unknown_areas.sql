WITH {star},
areas AS (
    SELECT eviction_key, unnest(['district', 'neighborhood']) AS dimension, unnest([f.district_key, f.neighborhood_key]) AS member_key,
           unnest([n.supervisor_district, n.neighborhood]) AS raw_value,
           radians(n.client_location.latitude) AS lat, radians(n.client_location.longitude) AS lon
    FROM fact_evictions f JOIN current_notices n ON n.eviction_id = f.eviction_key
),
spelt AS (
    SELECT *, upper(trim(regexp_replace(coalesce(raw_value, ''), '[\s\x{A0}]+', ' ', 'g'))) AS plain FROM areas WHERE member_key = -1
),
members AS (
    SELECT 'district' AS dimension, district_key AS member_key, district AS member, [district] AS names FROM dim_district WHERE district_key > 0
    UNION ALL SELECT 'neighborhood', neighborhood_key, neighborhood, [neighborhood, neighborhood_alt_name] FROM dim_neighborhood WHERE neighborhood_key > 0
),
names AS (
    SELECT dimension, name, min(member) AS member FROM (
        SELECT DISTINCT dimension, member, upper(trim(regexp_replace(unnest(names), '[\s\x{A0}]+', ' ', 'g'))) AS name FROM members)
    GROUP BY ALL HAVING count(DISTINCT member) = 1
),
pairs AS (
    SELECT a.eviction_key, a.dimension, b.eviction_key AS other, b.member_key,
           round(2 * 6371000 * asin(sqrt(power(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * power(sin((b.lon - a.lon) / 2), 2)))) AS metres
    FROM spelt a JOIN areas b ON a.dimension = b.dimension AND b.member_key <> -1 AND a.plain = '' AND abs(a.lat - b.lat) < 0.0001
    WHERE NOT isnan(a.lat + a.lon + b.lat + b.lon)
),
near AS (
    SELECT eviction_key, dimension, arg_min(member_key, (metres, other)) AS member_key FROM pairs WHERE metres <= 200 GROUP BY ALL
)
SELECT s.eviction_key, s.dimension, s.raw_value,
       CASE WHEN n.member IS NOT NULL THEN 'spelling' WHEN m.member IS NOT NULL THEN 'place' ELSE 'none' END AS method,
       coalesce(n.member, m.member) AS member
FROM spelt s
LEFT JOIN names n ON n.dimension = s.dimension AND s.plain <> ''
     AND n.name = CASE WHEN s.dimension = 'district' AND ltrim(s.plain, '0') <> '' THEN ltrim(s.plain, '0') ELSE s.plain END
LEFT JOIN near p ON p.eviction_key = s.eviction_key AND p.dimension = s.dimension
LEFT JOIN members m ON m.dimension = p.dimension AND m.member_key = p.member_key
