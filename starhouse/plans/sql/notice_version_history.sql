-- Every distinct (raw_id, updated_at) with the columns changed since the previous version.
WITH versions AS (
    SELECT raw_id, updated_at, min(landed_at) AS first_landed_at,
           arg_min(eviction_id, landed_at) AS eviction_id,
           arg_min(address, landed_at) AS address, arg_min(city, landed_at) AS city, arg_min(state, landed_at) AS state, arg_min(zip, landed_at) AS zip, arg_min(file_date, landed_at) AS file_date, arg_min(non_payment, landed_at) AS non_payment, arg_min(breach, landed_at) AS breach, arg_min(nuisance, landed_at) AS nuisance, arg_min(illegal_use, landed_at) AS illegal_use, arg_min(failure_to_sign_renewal, landed_at) AS failure_to_sign_renewal, arg_min(access_denial, landed_at) AS access_denial, arg_min(unapproved_subtenant, landed_at) AS unapproved_subtenant, arg_min(owner_move_in, landed_at) AS owner_move_in, arg_min(demolition, landed_at) AS demolition, arg_min(capital_improvement, landed_at) AS capital_improvement, arg_min(substantial_rehab, landed_at) AS substantial_rehab, arg_min(ellis_act_withdrawal, landed_at) AS ellis_act_withdrawal, arg_min(condo_conversion, landed_at) AS condo_conversion, arg_min(roommate_same_unit, landed_at) AS roommate_same_unit, arg_min(other_cause, landed_at) AS other_cause, arg_min(late_payments, landed_at) AS late_payments, arg_min(lead_remediation, landed_at) AS lead_remediation, arg_min(development, landed_at) AS development, arg_min(good_samaritan_ends, landed_at) AS good_samaritan_ends, arg_min(constraints_date, landed_at) AS constraints_date, arg_min(supervisor_district, landed_at) AS supervisor_district, arg_min(neighborhood, landed_at) AS neighborhood
    FROM notice_feed GROUP BY raw_id, updated_at
)
SELECT raw_id, updated_at, eviction_id,
       (row_number() OVER w)::INT AS version_no, first_landed_at,
       CASE WHEN row_number() OVER w = 1 THEN []::VARCHAR[] ELSE list_filter([
        CASE WHEN address IS DISTINCT FROM lag(address) OVER w THEN 'address' END,
        CASE WHEN city IS DISTINCT FROM lag(city) OVER w THEN 'city' END,
        CASE WHEN state IS DISTINCT FROM lag(state) OVER w THEN 'state' END,
        CASE WHEN zip IS DISTINCT FROM lag(zip) OVER w THEN 'zip' END,
        CASE WHEN file_date IS DISTINCT FROM lag(file_date) OVER w THEN 'file_date' END,
        CASE WHEN non_payment IS DISTINCT FROM lag(non_payment) OVER w THEN 'non_payment' END,
        CASE WHEN breach IS DISTINCT FROM lag(breach) OVER w THEN 'breach' END,
        CASE WHEN nuisance IS DISTINCT FROM lag(nuisance) OVER w THEN 'nuisance' END,
        CASE WHEN illegal_use IS DISTINCT FROM lag(illegal_use) OVER w THEN 'illegal_use' END,
        CASE WHEN failure_to_sign_renewal IS DISTINCT FROM lag(failure_to_sign_renewal) OVER w THEN 'failure_to_sign_renewal' END,
        CASE WHEN access_denial IS DISTINCT FROM lag(access_denial) OVER w THEN 'access_denial' END,
        CASE WHEN unapproved_subtenant IS DISTINCT FROM lag(unapproved_subtenant) OVER w THEN 'unapproved_subtenant' END,
        CASE WHEN owner_move_in IS DISTINCT FROM lag(owner_move_in) OVER w THEN 'owner_move_in' END,
        CASE WHEN demolition IS DISTINCT FROM lag(demolition) OVER w THEN 'demolition' END,
        CASE WHEN capital_improvement IS DISTINCT FROM lag(capital_improvement) OVER w THEN 'capital_improvement' END,
        CASE WHEN substantial_rehab IS DISTINCT FROM lag(substantial_rehab) OVER w THEN 'substantial_rehab' END,
        CASE WHEN ellis_act_withdrawal IS DISTINCT FROM lag(ellis_act_withdrawal) OVER w THEN 'ellis_act_withdrawal' END,
        CASE WHEN condo_conversion IS DISTINCT FROM lag(condo_conversion) OVER w THEN 'condo_conversion' END,
        CASE WHEN roommate_same_unit IS DISTINCT FROM lag(roommate_same_unit) OVER w THEN 'roommate_same_unit' END,
        CASE WHEN other_cause IS DISTINCT FROM lag(other_cause) OVER w THEN 'other_cause' END,
        CASE WHEN late_payments IS DISTINCT FROM lag(late_payments) OVER w THEN 'late_payments' END,
        CASE WHEN lead_remediation IS DISTINCT FROM lag(lead_remediation) OVER w THEN 'lead_remediation' END,
        CASE WHEN development IS DISTINCT FROM lag(development) OVER w THEN 'development' END,
        CASE WHEN good_samaritan_ends IS DISTINCT FROM lag(good_samaritan_ends) OVER w THEN 'good_samaritan_ends' END,
        CASE WHEN constraints_date IS DISTINCT FROM lag(constraints_date) OVER w THEN 'constraints_date' END,
        CASE WHEN supervisor_district IS DISTINCT FROM lag(supervisor_district) OVER w THEN 'supervisor_district' END,
        CASE WHEN neighborhood IS DISTINCT FROM lag(neighborhood) OVER w THEN 'neighborhood' END], lambda x: x IS NOT NULL) END AS changed_columns
FROM versions
WINDOW w AS (PARTITION BY raw_id ORDER BY updated_at)
