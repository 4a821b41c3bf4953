WITH {star}
SELECT year(file_day)::INT AS year,
       CASE WHEN strftime(file_day, '%m%d') IN ('0101', '0704', '1225', '1226') THEN 'Holiday' ELSE 'No holiday' END
           AS us_holiday,
       count(*)::BIGINT AS notices
FROM fact_months GROUP BY 1, 2
