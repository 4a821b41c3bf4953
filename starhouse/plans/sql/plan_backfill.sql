WITH runs AS (
    SELECT run_id, CAST(min(requested_at) AS DATE) AS day, regexp_replace(lower(arg_min(soql, requested_at)), '\s+', ' ', 'g') AS query,
           min(page_offset) FILTER (regexp_matches(body, '^\s*\[\s*\]\s*$')) AS finish, min(page_offset) FILTER (status_code <> 200) AS failed
    FROM api_pages GROUP BY run_id
),
covering AS (
    SELECT day, regexp_extract(query, 'where :created_at > ''([0-9-]+)'' or :updated_at > ''([0-9-]+)'' order by', ['a', 'b']) AS since,
           query NOT LIKE '% where %' AS everything
    FROM runs WHERE finish IS NOT NULL AND coalesce(failed >= finish, true)
),
days AS (
    SELECT CAST(unnest(generate_series(min(requested_at)::DATE, max(requested_at)::DATE - 1, INTERVAL 1 DAY)) AS DATE) AS d FROM api_pages
),
missed AS (
    SELECT d, d - (row_number() OVER (ORDER BY d))::INT AS island FROM days
    WHERE NOT EXISTS (FROM covering c WHERE d < c.day AND (everything OR (since.a = since.b AND d >= TRY_CAST(since.a AS DATE))))
),
stretches AS (SELECT min(d) AS first_day, max(d) AS last_day, count(*)::INT AS days FROM missed GROUP BY island)
SELECT *, format('$query=SELECT:*,* WHERE (:created_at >= ''{0}'' AND :created_at < ''{1}'') OR (:updated_at >= ''{0}'' AND :updated_at < ''{1}'') ORDER BY :id LIMIT 10000 OFFSET 0',
                 first_day::VARCHAR, (last_day + 1)::VARCHAR) AS soql
FROM stretches
