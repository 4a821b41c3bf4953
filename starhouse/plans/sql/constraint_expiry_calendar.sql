WITH {star},
report_day AS (SELECT CAST(max(landed_at) AS DATE) AS d FROM notice_feed)
SELECT strftime(constraints_date, '%Y/%m') AS end_month, supervisor_district, count(*)::BIGINT AS notices
FROM current_notices WHERE CAST(constraints_date AS DATE) > (SELECT d FROM report_day)
GROUP BY 1, 2
