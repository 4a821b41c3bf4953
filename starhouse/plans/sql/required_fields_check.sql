SELECT column_name, null_rows::BIGINT AS null_rows, null_rows = 0 AS passes FROM (
    SELECT 'raw_id' AS column_name, count(*) FILTER (WHERE raw_id IS NULL) AS null_rows FROM notice_feed
    UNION ALL SELECT 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM notice_feed
    UNION ALL SELECT 'updated_at', count(*) FILTER (WHERE updated_at IS NULL) FROM notice_feed
    UNION ALL SELECT 'eviction_id', count(*) FILTER (WHERE eviction_id IS NULL) FROM notice_feed)
