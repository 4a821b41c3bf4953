WITH {star},
dated AS (
    SELECT d.district, f.reason_group_key, year(f.file_day)::INT AS year
    FROM fact_months f JOIN dim_district d ON d.district_key = f.district_key
),
totals AS (SELECT district, year, count(*) AS total FROM dated GROUP BY 1, 2),
cited AS (
    SELECT district, reason_desc, year, count(*) AS n
    FROM dated JOIN bridge b USING (reason_group_key) JOIN reason_names r ON r.reason_key = b.reason_key
    GROUP BY 1, 2, 3
),
listed AS (SELECT district, reason_desc, year FROM cited UNION SELECT district, reason_desc, year + 1 FROM cited),
shares AS (
    SELECT l.district, l.reason_desc, l.year, coalesce(c.n, 0)::BIGINT AS notices, coalesce(c.n, 0) / t.total AS share,
           CASE WHEN b.total IS NOT NULL THEN coalesce(p.n, 0) / b.total END AS prev_share
    FROM listed l JOIN totals t ON t.district = l.district AND t.year = l.year
    LEFT JOIN cited c ON c.district = l.district AND c.reason_desc = l.reason_desc AND c.year = l.year
    LEFT JOIN totals b ON b.district = l.district AND b.year = l.year - 1
    LEFT JOIN cited p ON p.district = l.district AND p.reason_desc = l.reason_desc AND p.year = l.year - 1
)
SELECT *, share - prev_share AS change FROM shares
