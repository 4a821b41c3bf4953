WITH {star},
report_day AS (SELECT CAST(max(landed_at) AS DATE) AS d FROM notice_feed),
marked AS (
    SELECT supervisor_district, constraints_date,
           constraints_date IS NOT NULL AND CAST(constraints_date AS DATE) > (SELECT d FROM report_day) AS active
    FROM current_notices
)
SELECT supervisor_district, count(*)::BIGINT AS notices, count(*) FILTER (WHERE active)::BIGINT AS active,
       max(constraints_date) FILTER (WHERE active) AS latest_end
FROM marked GROUP BY supervisor_district
