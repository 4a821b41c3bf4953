WITH {star},
dated AS (
    SELECT f.year_month, r.reason_desc, d.district, h.neighborhood, f.eviction_key,
           CASE WHEN h.median_household_income IS NULL THEN 'Unknown' WHEN h.median_household_income < 0 THEN '(,0)'
                WHEN h.median_household_income < 50000 THEN '[0,50000)' WHEN h.median_household_income < 100000 THEN '[50000,100000)'
                WHEN h.median_household_income < 150000 THEN '[100000,150000)' ELSE '[150000,)' END AS income
    FROM fact_months f JOIN bridge b ON b.reason_group_key = f.reason_group_key
    JOIN reason_names r ON r.reason_key = b.reason_key
    JOIN dim_district d ON d.district_key = f.district_key
    JOIN dim_neighborhood h ON h.neighborhood_key = f.neighborhood_key
    WHERE f.file_date_key >= 20200401
),
found AS (
    SELECT 'all' AS subject, 'all' AS member, year_month, count(DISTINCT eviction_key) AS n FROM dated GROUP BY ALL
    UNION ALL SELECT 'reason', reason_desc, year_month, count(DISTINCT eviction_key) FROM dated GROUP BY ALL
    UNION ALL SELECT 'district', district, year_month, count(DISTINCT eviction_key) FROM dated GROUP BY ALL
    UNION ALL SELECT 'neighborhood', neighborhood, year_month, count(DISTINCT eviction_key) FROM dated GROUP BY ALL
    UNION ALL SELECT 'income', income, year_month, count(DISTINCT eviction_key) FROM dated GROUP BY ALL
),
months AS (
    SELECT strftime(m, '%Y/%m') AS year_month
    FROM (SELECT unnest(generate_series(TIMESTAMP '2020-04-01', (SELECT max(strptime(year_month, '%Y/%m')) FROM dated), INTERVAL 1 MONTH)) AS m)
)
SELECT k.subject, k.member, m.year_month, coalesce(f.n, 0)::BIGINT AS notices
FROM (SELECT DISTINCT subject, member FROM found) k CROSS JOIN months m
LEFT JOIN found f ON f.subject = k.subject AND f.member = k.member AND f.year_month = m.year_month
