WITH {star},
last AS (SELECT date_diff('month', DATE '1990-01-01', max(landed_at)) - 1 AS l FROM notice_feed),
delays AS (
    SELECT date_diff('month', DATE '1990-01-01', f.file_day) AS m,
           greatest(date_diff('month', f.file_day, CAST(n.created_at AS DATE)), 0) AS delay
    FROM fact_months f JOIN current_notices n ON n.eviction_id = f.eviction_key
),
growth AS (
    SELECT d, CASE WHEN count(*) FILTER (delay < d) > 0 THEN count(*) FILTER (delay <= d) / count(*) FILTER (delay < d) ELSE 1 END AS f
    FROM range(1, 7) r(d) CROSS JOIN last LEFT JOIN delays ON m BETWEEN l - d - 23 AND l - d GROUP BY d
),
seen AS (
    SELECT k, l - k AS month, count(m) AS observed
    FROM range(0, 6) r(k) CROSS JOIN last LEFT JOIN delays ON m = l - k AND delay <= k GROUP BY ALL
)
SELECT strftime(DATE '1990-01-01' + to_months(month::INT), '%Y/%m') AS year_month, observed::BIGINT AS observed,
       observed * (SELECT product(f) FROM growth WHERE d > k) AS estimate
FROM seen
