WITH {star},
dated AS (
    SELECT d.district, date_diff('month', DATE '1990-01-01', f.file_day) AS m,
           nullif(trim(regexp_replace(upper(f.street_address), '[\s\x{A0}]+', ' ', 'g')), '') AS address
    FROM fact_months f JOIN dim_district d USING (district_key)
),
counted AS (SELECT * FROM dated UNION ALL SELECT 'All', m, address FROM dated),
months AS (SELECT unnest(range((SELECT min(m) FROM dated), (SELECT max(m) FROM dated) + 1)) AS upto)
SELECT g.district, strftime(DATE '1990-01-01' + to_months(months.upto::INT), '%Y/%m') AS year_month,
       count(c.m)::BIGINT AS notices, count(DISTINCT c.address)::BIGINT AS addresses
FROM (SELECT DISTINCT district FROM counted) g CROSS JOIN months
LEFT JOIN counted c ON c.district = g.district AND c.m BETWEEN months.upto - 11 AND months.upto
GROUP BY ALL
