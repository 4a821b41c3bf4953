WITH {star},
counts AS (
    SELECT district_key, location_key, date_diff('quarter', DATE '1990-01-01', file_day) AS q, count(*) AS notices
    FROM fact_months WHERE location_key <> -1 GROUP BY ALL
),
compared AS (
    SELECT c.*, coalesce((SELECT sum(p.notices) FROM counts p WHERE p.district_key = c.district_key AND p.location_key = c.location_key
                          AND p.q BETWEEN c.q - 4 AND c.q - 1), 0) / 4 AS past_mean
    FROM counts c
)
SELECT d.district, strftime(DATE '1990-01-01' + to_months((3 * q)::INT), '%Y') || '/Q' || (q % 4 + 1) AS quarter,
       (row_number() OVER (PARTITION BY c.district_key, q ORDER BY notices - past_mean DESC, notices DESC, city, state, zip_code))::INT AS rank,
       city, state, zip_code, notices::BIGINT AS notices, past_mean, notices - past_mean AS rise
FROM compared c JOIN dim_district d USING (district_key) JOIN dim_location l USING (location_key)
WHERE notices > past_mean AND q >= (SELECT min(q) FROM counts) + 4
QUALIFY rank <= 10
