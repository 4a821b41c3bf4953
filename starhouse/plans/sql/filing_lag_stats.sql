WITH {star},
lags AS (
    SELECT year(file_date)::INT AS file_year,
           date_diff('day', CAST(file_date AS DATE), CAST(created_at AS DATE)) AS lag
    FROM current_notices WHERE file_date IS NOT NULL
)
SELECT file_year, count(*)::BIGINT AS notices, min(lag)::INT AS min_lag, max(lag)::INT AS max_lag,
       median(lag)::DOUBLE AS median_lag, avg(CASE WHEN lag > 31 THEN 1 ELSE 0 END)::DOUBLE AS late_share
FROM lags GROUP BY file_year
