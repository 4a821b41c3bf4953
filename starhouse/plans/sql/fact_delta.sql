-- Fact rows of the later landings, as one batch applied to the complete snapshot's star.
WITH first_snap AS (SELECT min(landed_at) AS t FROM notice_feed),
latest AS (
    SELECT *, landed_at = (SELECT t FROM first_snap) AS in_base,
           row_number() OVER (PARTITION BY eviction_id, landed_at = (SELECT t FROM first_snap)
                              ORDER BY updated_at DESC, raw_id DESC, landed_at DESC) AS rn
    FROM notice_feed WHERE eviction_id IS NOT NULL
),
cur AS (
    SELECT * EXCLUDE (rn), list_filter([
        CASE WHEN non_payment THEN 'non_payment' END, CASE WHEN breach THEN 'breach' END,
        CASE WHEN nuisance THEN 'nuisance' END, CASE WHEN illegal_use THEN 'illegal_use' END,
        CASE WHEN failure_to_sign_renewal THEN 'failure_to_sign_renewal' END,
        CASE WHEN access_denial THEN 'access_denial' END,
        CASE WHEN unapproved_subtenant THEN 'unapproved_subtenant' END,
        CASE WHEN owner_move_in THEN 'owner_move_in' END, CASE WHEN demolition THEN 'demolition' END,
        CASE WHEN capital_improvement THEN 'capital_improvement' END,
        CASE WHEN substantial_rehab THEN 'substantial_rehab' END,
        CASE WHEN ellis_act_withdrawal THEN 'ellis_act_withdrawal' END,
        CASE WHEN condo_conversion THEN 'condo_conversion' END,
        CASE WHEN roommate_same_unit THEN 'roommate_same_unit' END,
        CASE WHEN other_cause THEN 'other_cause' END, CASE WHEN late_payments THEN 'late_payments' END,
        CASE WHEN lead_remediation THEN 'lead_remediation' END,
        CASE WHEN development THEN 'development' END,
        CASE WHEN good_samaritan_ends THEN 'good_samaritan_ends' END], lambda x: x IS NOT NULL) AS raw_codes,
        coalesce(city, 'Unknown') AS c, coalesce(state, 'Unknown') AS s, coalesce(zip, 'Unknown') AS z
    FROM latest WHERE rn = 1
),
sets AS (
    SELECT *, CASE WHEN len(raw_codes) = 0 THEN ['Unknown'] ELSE raw_codes END AS codes,
           CASE WHEN len(raw_codes) = 0 THEN 'Unknown' ELSE array_to_string(raw_codes, '|') END AS concat_reason
    FROM cur
),
base_groups AS (
    SELECT row_number() OVER (ORDER BY concat_reason) AS g, concat_reason
    FROM (SELECT DISTINCT concat_reason FROM sets WHERE in_base)
),
new_groups AS (
    SELECT (SELECT coalesce(max(g), 0) FROM base_groups) + row_number() OVER (ORDER BY codes) AS g, concat_reason
    FROM (SELECT DISTINCT codes, concat_reason FROM sets
          WHERE NOT in_base AND concat_reason NOT IN (SELECT concat_reason FROM base_groups))
),
all_groups AS (SELECT * FROM base_groups UNION ALL SELECT * FROM new_groups),
base_locations AS (
    SELECT row_number() OVER (ORDER BY c, s, z) AS l, c, s, z
    FROM (SELECT DISTINCT c, s, z FROM sets WHERE in_base)
    WHERE NOT (c = 'Unknown' AND s = 'Unknown' AND z = 'Unknown')
),
new_locations AS (
    SELECT (SELECT coalesce(max(l), 0) FROM base_locations) + row_number() OVER (ORDER BY c, s, z) AS l, c, s, z
    FROM (SELECT DISTINCT c, s, z FROM sets t WHERE NOT in_base
          AND NOT (c = 'Unknown' AND s = 'Unknown' AND z = 'Unknown')
          AND NOT EXISTS (SELECT 1 FROM base_locations b WHERE b.c = t.c AND b.s = t.s AND b.z = t.z))
),
all_locations AS (SELECT * FROM base_locations UNION ALL SELECT * FROM new_locations),
districts AS (SELECT row_number() OVER (ORDER BY district) AS k, district FROM district_census),
hoods AS (SELECT row_number() OVER (ORDER BY acs_name) AS k, db_name FROM neighborhood_census),
facts AS (
    SELECT n.in_base, n.eviction_id AS eviction_key,
           coalesce(l.l, -1)::INT AS location_key, coalesce(d.k, -1)::INT AS district_key,
           coalesce(h.k, -1)::INT AS neighborhood_key, g.g::INT AS reason_group_key,
           CASE WHEN n.file_date = date_trunc('day', n.file_date)
                 AND CAST(n.file_date AS DATE) BETWEEN DATE '1997-01-01' AND DATE '2026-12-31'
                THEN CAST(strftime(n.file_date, '%Y%m%d') AS INT) ELSE -1 END AS file_date_key,
           CASE WHEN n.constraints_date = date_trunc('day', n.constraints_date)
                 AND CAST(n.constraints_date AS DATE) BETWEEN DATE '1997-01-01' AND DATE '2026-12-31'
                THEN CAST(strftime(n.constraints_date, '%Y%m%d') AS INT) ELSE -1 END AS constraints_date_key,
           n.address AS street_address
    FROM sets n
    JOIN all_groups g ON g.concat_reason = n.concat_reason
    LEFT JOIN all_locations l ON l.c = n.c AND l.s = n.s AND l.z = n.z
    LEFT JOIN districts d ON d.district = n.supervisor_district
    LEFT JOIN hoods h ON h.db_name = n.neighborhood
)
SELECT * EXCLUDE (in_base) FROM facts WHERE NOT in_base
