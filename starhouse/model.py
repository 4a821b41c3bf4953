"""Schemas and fixed reference data of the housing-notice warehouse.

Only this module, the plans and the analytics know the notice schema; the
operators take column names as arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 eviction reasons: (reason_key, flag column / reason code, label).
# Keys follow the order in which the source declares its flag columns; the
# labels are the display names the warehouse publishes in dim_reason.
REASONS: list[tuple[int, str, str]] = [
    (1, "non_payment", "Non-Payment"),
    (2, "breach", "Breach"),
    (3, "nuisance", "Nuisance"),
    (4, "illegal_use", "Illegal Use"),
    (5, "failure_to_sign_renewal", "Failure to Sign Renewal"),
    (6, "access_denial", "Access Denial"),
    (7, "unapproved_subtenant", "Unapproved Subtenant"),
    (8, "owner_move_in", "Owner Move-In"),
    (9, "demolition", "Demolition"),
    (10, "capital_improvement", "Capital Improvement"),
    (11, "substantial_rehab", "Substantial Rehab"),
    (12, "ellis_act_withdrawal", "Ellis Act Withdrawal"),
    (13, "condo_conversion", "Condo Conversion"),
    (14, "roommate_same_unit", "Roommate Same Unit"),
    (15, "other_cause", "Other Cause"),
    (16, "late_payments", "Late Payments"),
    (17, "lead_remediation", "Lead Remediation"),
    (18, "development", "Development"),
    (19, "good_samaritan_ends", "Good Samaritan Ends"),
]
REASON_FLAGS: list[str] = [code for _, code, _ in REASONS]

UNKNOWN = "Unknown"
UNKNOWN_KEY = -1

# Census measures: (raw CSV column, dimension column, target type), in file order.
INT = T.IntegerType()
DEC = T.DecimalType(20, 6)
CENSUS_MEASURES: list[tuple[str, str, T.DataType]] = [
    ("population", "population", INT),
    ("households", "households", INT),
    ("perc_asian", "percent_asian", DEC),
    ("perc_black", "percent_black", DEC),
    ("perc_white", "percent_white", DEC),
    ("perc_nat_am", "percent_native_am", DEC),
    ("perc_nat_pac", "percent_pacific_isle", DEC),
    ("perc_other", "percent_other_race", DEC),
    ("perc_latin", "percent_latin", DEC),
    ("median_age", "median_age", DEC),
    ("total_units", "total_units", INT),
    ("perc_owner_occupied", "percent_owner_occupied", DEC),
    ("perc_renter_occupied", "percent_renter_occupied", DEC),
    ("median_rent_as_perc_of_income", "median_rent_as_perc_of_income", DEC),
    ("median_household_income", "median_household_income", DEC),
    ("median_family_income", "median_family_income", DEC),
    ("per_capita_income", "per_capita_income", DEC),
    ("perc_in_poverty", "percent_in_poverty", DEC),
]
CENSUS_RAW_MEASURES = [raw for raw, _, _ in CENSUS_MEASURES]

NTZ = T.TimestampNTZType()
STR = T.StringType()
BOOL = T.BooleanType()

# Typed raw notice table (31 columns), in table order.
RAW_NOTICE_SCHEMA = T.StructType(
    [
        T.StructField("raw_id", STR),
        T.StructField("created_at", NTZ),
        T.StructField("updated_at", NTZ),
        T.StructField("eviction_id", STR),
        T.StructField("address", STR),
        T.StructField("city", STR),
        T.StructField("state", STR),
        T.StructField("zip", STR),
        T.StructField("file_date", NTZ),
        *[T.StructField(flag, BOOL) for flag in REASON_FLAGS],
        T.StructField("constraints_date", NTZ),
        T.StructField("supervisor_district", STR),
        T.StructField("neighborhood", STR),
    ]
)
RAW_NOTICE_COLUMNS = RAW_NOTICE_SCHEMA.fieldNames()
REQUIRED_NOTICE_COLUMNS = ["raw_id", "created_at", "updated_at", "eviction_id"]
# Business columns compared between versions of one notice.
NOTICE_CONTENT_COLUMNS = RAW_NOTICE_COLUMNS[4:]

# Source record field names of the three system fields.
SYSTEM_FIELDS = {":id": "raw_id", ":created_at": "created_at", ":updated_at": "updated_at"}

DISTRICT_RAW_SCHEMA = T.StructType(
    [T.StructField("district", STR)] + [T.StructField(c, STR) for c in CENSUS_RAW_MEASURES]
)
NEIGHBORHOOD_RAW_SCHEMA = T.StructType(
    [T.StructField("acs_name", STR), T.StructField("db_name", STR)]
    + [T.StructField(c, STR) for c in CENSUS_RAW_MEASURES]
)

_MEASURE_FIELDS = [T.StructField(dim, typ) for _, dim, typ in CENSUS_MEASURES]
DIM_DISTRICT_SCHEMA = T.StructType(
    [T.StructField("district_key", INT), T.StructField("district", STR)] + _MEASURE_FIELDS
)
DIM_NEIGHBORHOOD_SCHEMA = T.StructType(
    [
        T.StructField("neighborhood_key", INT),
        T.StructField("neighborhood", STR),
        T.StructField("neighborhood_alt_name", STR),
    ]
    + _MEASURE_FIELDS
)
DIM_LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("location_key", INT),
        T.StructField("city", STR),
        T.StructField("state", STR),
        T.StructField("zip_code", STR),
    ]
)
DIM_REASON_SCHEMA = T.StructType(
    [
        T.StructField("reason_key", INT),
        T.StructField("reason_code", STR),
        T.StructField("reason_desc", STR),
    ]
)
BRIDGE_SCHEMA = T.StructType(
    [T.StructField("reason_group_key", INT), T.StructField("reason_key", INT)]
)
FACT_SCHEMA = T.StructType(
    [
        T.StructField("eviction_key", STR),
        T.StructField("location_key", INT),
        T.StructField("district_key", INT),
        T.StructField("neighborhood_key", INT),
        T.StructField("reason_group_key", INT),
        T.StructField("file_date_key", INT),
        T.StructField("constraints_date_key", INT),
        T.StructField("street_address", STR),
    ]
)
FACT_COLUMNS = FACT_SCHEMA.fieldNames()

# Star tables and the column each must be unique by (None: no single key).
STAR_TABLE_KEYS: dict[str, str | None] = {
    "dim_district": "district_key",
    "dim_neighborhood": "neighborhood_key",
    "dim_location": "location_key",
    "dim_reason": "reason_key",
    "br_reason_group": None,
    "dim_date": "date_key",
    "fact_evictions": "eviction_key",
}

# Calendar range of dim_date, inclusive.
CALENDAR_START = "1997-01-01"
CALENDAR_END = "2026-12-31"

# Lookback window of the incremental extract, in days.
LOOKBACK_DAYS = 31
# Batch size limit the pipelines apply to one extract run, in bytes.
MAX_BATCH_BYTES = 500_000_000
