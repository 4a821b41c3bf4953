WITH {star},
own AS (
    SELECT eviction_id, trim(regexp_replace(upper(address), '[\s\x{00A0}]+', ' ', 'g')) AS address_key,
           CAST(file_date AS DATE) AS file_date, CAST(constraints_date AS DATE) AS constraints_date
    FROM current_notices WHERE file_date IS NOT NULL
)
SELECT n.eviction_id, n.address_key, n.file_date, n.constraints_date, count(*)::BIGINT AS later_notices,
       min(o.file_date) AS first_later_date
FROM own n JOIN own o ON o.address_key = n.address_key AND o.file_date > n.file_date AND o.file_date <= n.constraints_date
WHERE n.address_key <> ''
GROUP BY 1, 2, 3, 4
