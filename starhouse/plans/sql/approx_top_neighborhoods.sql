WITH counts AS (SELECT neighborhood, count(*) AS n FROM notice_feed GROUP BY neighborhood)
SELECT neighborhood, n::BIGINT AS est_rows FROM counts
WHERE neighborhood IS NOT NULL AND n > 0.05 * (SELECT count(*) FROM notice_feed)
