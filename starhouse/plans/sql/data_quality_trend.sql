WITH newest AS (
    SELECT * FROM notice_feed WHERE eviction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY landed_at, eviction_id ORDER BY updated_at DESC, raw_id DESC) = 1
),
parts AS (
    SELECT landed_at,
           coalesce(supervisor_district NOT IN (SELECT district FROM district_census), true) AS d,
           coalesce(neighborhood NOT IN (SELECT db_name FROM neighborhood_census WHERE db_name IS NOT NULL), true) AS h,
           coalesce(city, 'Unknown') = 'Unknown' AND coalesce(state, 'Unknown') = 'Unknown' AND coalesce(zip, 'Unknown') = 'Unknown' AS l
    FROM newest
)
SELECT landed_at, count(p.landed_at)::BIGINT AS notices, avg(d::INT) AS district_share, avg(h::INT) AS neighborhood_share,
       avg(l::INT) AS location_share, avg((d OR h OR l)::INT) AS any_share
FROM (SELECT DISTINCT landed_at FROM notice_feed) LEFT JOIN parts p USING (landed_at) GROUP BY landed_at
