WITH {star}
SELECT dayname(file_day) AS weekday_name,
       CASE WHEN isodow(file_day) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS weekend,
       count(*)::BIGINT AS notices
FROM fact_months GROUP BY 1, 2
