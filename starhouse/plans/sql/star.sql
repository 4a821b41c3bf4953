-- The full-load star of notice_feed and the two census files, as common table
-- expressions: current notices, reason sets, dimensions and facts.
current_notices AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY eviction_id ORDER BY updated_at DESC, raw_id DESC, landed_at DESC) AS rn
        FROM notice_feed WHERE eviction_id IS NOT NULL)
    WHERE rn = 1
),
reason_names(reason_key, reason_code, reason_desc) AS (
    VALUES (-1, 'Unknown', 'Unknown'), (1, 'non_payment', 'Non-Payment'), (2, 'breach', 'Breach'),
    (3, 'nuisance', 'Nuisance'), (4, 'illegal_use', 'Illegal Use'),
    (5, 'failure_to_sign_renewal', 'Failure to Sign Renewal'), (6, 'access_denial', 'Access Denial'),
    (7, 'unapproved_subtenant', 'Unapproved Subtenant'), (8, 'owner_move_in', 'Owner Move-In'),
    (9, 'demolition', 'Demolition'), (10, 'capital_improvement', 'Capital Improvement'),
    (11, 'substantial_rehab', 'Substantial Rehab'), (12, 'ellis_act_withdrawal', 'Ellis Act Withdrawal'),
    (13, 'condo_conversion', 'Condo Conversion'), (14, 'roommate_same_unit', 'Roommate Same Unit'),
    (15, 'other_cause', 'Other Cause'), (16, 'late_payments', 'Late Payments'),
    (17, 'lead_remediation', 'Lead Remediation'), (18, 'development', 'Development'),
    (19, 'good_samaritan_ends', 'Good Samaritan Ends')
),
notice_codes AS (
    SELECT eviction_id, list_filter([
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
        CASE WHEN good_samaritan_ends THEN 'good_samaritan_ends' END], lambda x: x IS NOT NULL) AS codes
    FROM current_notices
),
notice_sets AS (
    SELECT eviction_id,
           CASE WHEN len(codes) = 0 THEN ['Unknown'] ELSE codes END AS reason_codes,
           CASE WHEN len(codes) = 0 THEN 'Unknown' ELSE array_to_string(codes, '|') END AS concat_reason,
           len(codes)::INT AS reason_count
    FROM notice_codes
),
reason_groups AS (
    SELECT (row_number() OVER (ORDER BY concat_reason))::INT AS reason_group_key, concat_reason, reason_codes
    FROM (SELECT DISTINCT concat_reason, reason_codes FROM notice_sets)
),
bridge AS (
    SELECT DISTINCT g.reason_group_key, r.reason_key::INT AS reason_key
    FROM (SELECT reason_group_key, unnest(reason_codes) AS code FROM reason_groups) g
    JOIN reason_names r ON r.reason_code = g.code
),
dim_district AS (
    SELECT (row_number() OVER (ORDER BY district))::INT AS district_key, district,
           TRY_CAST(trim(households) AS INT) AS households
    FROM district_census
    UNION ALL SELECT -1, 'Unknown', NULL
),
dim_neighborhood AS (
    SELECT (row_number() OVER (ORDER BY acs_name))::INT AS neighborhood_key, acs_name AS neighborhood,
           db_name AS neighborhood_alt_name, TRY_CAST(trim(households) AS INT) AS households,
           TRY_CAST(trim(median_household_income) AS DECIMAL(20, 6)) AS median_household_income
    FROM neighborhood_census
    UNION ALL SELECT -1, 'Unknown', NULL, NULL, NULL
),
location_triples AS (
    SELECT DISTINCT coalesce(city, 'Unknown') AS city, coalesce(state, 'Unknown') AS state,
           coalesce(zip, 'Unknown') AS zip_code
    FROM current_notices
),
dim_location AS (
    SELECT (row_number() OVER (ORDER BY city, state, zip_code))::INT AS location_key, city, state, zip_code
    FROM location_triples
    WHERE NOT (city = 'Unknown' AND state = 'Unknown' AND zip_code = 'Unknown')
    UNION ALL SELECT -1, 'Unknown', 'Unknown', 'Unknown'
),
fact_evictions AS (
    SELECT n.eviction_id AS eviction_key,
           coalesce(l.location_key, -1)::INT AS location_key,
           coalesce(d.district_key, -1)::INT AS district_key,
           coalesce(h.neighborhood_key, -1)::INT AS neighborhood_key,
           g.reason_group_key,
           CASE WHEN n.file_date = date_trunc('day', n.file_date)
                 AND CAST(n.file_date AS DATE) BETWEEN DATE '1997-01-01' AND DATE '2026-12-31'
                THEN CAST(strftime(n.file_date, '%Y%m%d') AS INT) ELSE -1 END AS file_date_key,
           CASE WHEN n.constraints_date = date_trunc('day', n.constraints_date)
                 AND CAST(n.constraints_date AS DATE) BETWEEN DATE '1997-01-01' AND DATE '2026-12-31'
                THEN CAST(strftime(n.constraints_date, '%Y%m%d') AS INT) ELSE -1 END AS constraints_date_key,
           n.address AS street_address
    FROM current_notices n
    JOIN notice_sets s ON s.eviction_id = n.eviction_id
    JOIN reason_groups g ON g.concat_reason = s.concat_reason
    LEFT JOIN dim_location l ON l.city = coalesce(n.city, 'Unknown') AND l.state = coalesce(n.state, 'Unknown')
         AND l.zip_code = coalesce(n.zip, 'Unknown')
    LEFT JOIN dim_district d ON d.district = n.supervisor_district AND d.district_key > 0
    LEFT JOIN dim_neighborhood h ON h.neighborhood_alt_name = n.neighborhood
),
fact_months AS (
    SELECT f.*, strftime(strptime(CAST(file_date_key AS VARCHAR), '%Y%m%d'), '%Y/%m') AS year_month,
           CAST(strptime(CAST(file_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS file_day
    FROM fact_evictions f WHERE file_date_key <> -1
)
