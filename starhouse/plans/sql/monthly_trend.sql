WITH {star}
SELECT year_month, count(*)::BIGINT AS notices FROM fact_months GROUP BY year_month
