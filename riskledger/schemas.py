"""Declared schemas of every layer, text widths and sentinel lists.

Schemas are declared, never inferred.  Raw extracts are all text; silver and
gold are typed.  Money is always ``decimal(15,2)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
SUM_MONEY = T.DecimalType(25, 2)


_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "double": T.DoubleType(),
    "decimal(15,2)": MONEY,
}


def _struct(spec: str) -> T.StructType:
    """Builds a flat StructType from ``name type, name type, ...``."""
    fields = []
    for part in spec.replace("decimal(15,2)", "decimal(15|2)").split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.replace("|", ",")]))
    return T.StructType(fields)


# --- raw source columns (all text), in source table order -----------------

POLICY_SOURCE_COLUMNS = [
    "policy_id", "policy_number", "customer_id", "agent_id", "coverage_id",
    "line_of_business", "policy_status", "effective_date", "expiration_date",
    "policy_term_months", "annual_premium", "monthly_premium", "deductible",
    "coverage_limit", "payment_plan", "cancellation_date", "cancellation_reason",
    "underwriting_score", "risk_state", "created_date", "modified_date",
]

CLAIM_SOURCE_COLUMNS = [
    "claim_id", "claim_number", "policy_id", "loss_date", "fnol_date",
    "reported_date", "peril_type", "loss_description", "claim_status",
    "reserve_amount", "settlement_amount", "close_date", "adjuster_id",
    "adjuster_notes", "subrogation_flag", "fraud_flag", "cat_event_name",
    "litigation_flag", "created_date", "modified_date",
]

AGENT_SOURCE_COLUMNS = [
    "agent_id", "agent_first_name", "agent_last_name", "agent_email",
    "agent_phone", "agency_name", "agency_city", "agency_state", "agency_zip",
    "license_number", "licensed_states", "line_of_business", "hire_date",
    "termination_date", "is_active", "ytd_policies_written",
    "ytd_premium_written", "created_date", "modified_date",
]

COVERAGE_SOURCE = _struct(
    "coverage_id string, coverage_name string, line_of_business string, "
    "coverage_type string, min_limit decimal(15,2), max_limit decimal(15,2), "
    "min_deductible decimal(15,2), max_deductible decimal(15,2), "
    "effective_date date, is_active boolean, policy_admin_code string, "
    "created_date date, modified_date date"
)

CUSTOMER_DOCUMENT = T.StructType(
    _struct("id string, firstName string, lastName string, email string, phone string, "
            "dateOfBirth string, gender string").fields
    + [
        T.StructField("address", _struct("street string, suite string, city string, state string, zipcode string")),
        T.StructField(
            "profile",
            _struct("maritalStatus string, occupation string, creditScore string, riskTier string, "
                    "preferredContact string, customerSince string"),
        ),
        T.StructField("meta", _struct("sourceSystem string, createdDate string, modifiedDate string")),
    ]
)

# Document path -> flat silver column, in silver column order.
CUSTOMER_PATHS = [
    ("id", "customer_id"),
    ("firstName", "first_name"),
    ("lastName", "last_name"),
    ("email", "email"),
    ("phone", "phone"),
    ("dateOfBirth", "date_of_birth"),
    ("gender", "gender"),
    ("address.street", "address_street"),
    ("address.suite", "address_suite"),
    ("address.city", "address_city"),
    ("address.state", "address_state"),
    ("address.zipcode", "zip_code"),
    ("profile.maritalStatus", "marital_status"),
    ("profile.occupation", "occupation"),
    ("profile.creditScore", "credit_score"),
    ("profile.riskTier", "risk_tier"),
    ("profile.preferredContact", "preferred_contact"),
    ("profile.customerSince", "customer_since"),
    ("meta.sourceSystem", "source_system"),
    ("meta.createdDate", "created_date"),
    ("meta.modifiedDate", "modified_date"),
]

LOAD_MARKS = _struct("table_name string, last_load_date timestamp")

VALIDATION_LOG = _struct(
    "log_id bigint, run_id string, layer string, table_name string, "
    "check_name string, check_status string, expected_value string, "
    "actual_value string, error_message string, logged_at timestamp"
)

# --- text widths that silver cuts columns to (characters) -------------------

POLICY_WIDTHS = {
    "policy_id": 15, "policy_number": 30, "customer_id": 15, "agent_id": 10,
    "coverage_id": 10, "line_of_business": 20, "policy_status": 20,
    "payment_plan": 20, "cancellation_reason": 50, "risk_state": 2,
}

CLAIM_WIDTHS = {
    "claim_id": 15, "claim_number": 25, "policy_id": 15, "peril_type": 50,
    "loss_description": 200, "claim_status": 20, "adjuster_id": 10,
    "adjuster_notes": 300, "subrogation_flag": 1, "fraud_flag": 1,
    "cat_event_name": 50, "litigation_flag": 1,
}

AGENT_WIDTHS = {
    "agent_id": 10, "agent_first_name": 50, "agent_last_name": 50,
    "agency_name": 100, "agency_city": 50, "agency_state": 2, "agency_zip": 10,
    "license_number": 20, "licensed_states": 200, "line_of_business": 50,
}

# --- sentinel words that stand for "no value" (compared trimmed, upper-cased)

RESERVE_SENTINELS = ["N/A", "UNKNOWN", ""]
UNDERWRITING_SENTINELS = ["N/A", "UNKNOWN", ""]
CREDIT_SCORE_SENTINELS = ["N/A", "UNKNOWN", "NULL", ""]

# --- silver ---------------------------------------------------------------

SILVER_COVERAGE = T.StructType(
    COVERAGE_SOURCE.fields + [T.StructField("silver_load_date", T.DateType())]
)

SILVER_AGENT = _struct(
    "agent_id string, agent_first_name string, agent_last_name string, "
    "agent_email string, agent_phone string, agency_name string, "
    "agency_city string, agency_state string, agency_zip string, "
    "license_number string, licensed_states string, line_of_business string, "
    "hire_date date, termination_date date, is_active int, "
    "ytd_policies_written int, ytd_premium_written decimal(15,2), "
    "created_date date, modified_date date, silver_load_date date"
)

SILVER_CUSTOMER = _struct(
    "customer_id string, first_name string, last_name string, email string, "
    "phone string, date_of_birth date, gender string, address_street string, "
    "address_suite string, address_city string, address_state string, "
    "zip_code string, marital_status string, occupation string, "
    "credit_score int, risk_tier string, preferred_contact string, "
    "customer_since date, source_system string, created_date date, "
    "modified_date date, silver_load_date date"
)

SILVER_POLICY = _struct(
    "policy_id string, policy_number string, customer_id string, "
    "agent_id string, coverage_id string, line_of_business string, "
    "policy_status string, effective_date date, expiration_date date, "
    "policy_term_months int, annual_premium decimal(15,2), "
    "monthly_premium decimal(15,2), deductible decimal(15,2), "
    "coverage_limit decimal(15,2), payment_plan string, "
    "cancellation_date date, cancellation_reason string, "
    "underwriting_score int, risk_state string, created_date date, "
    "modified_date date, silver_load_date date"
)

SILVER_CLAIMS = _struct(
    "claim_id string, claim_number string, policy_id string, loss_date date, "
    "fnol_date date, reported_date date, peril_type string, "
    "loss_description string, claim_status string, "
    "reserve_amount decimal(15,2), settlement_amount decimal(15,2), "
    "close_date date, adjuster_id string, adjuster_notes string, "
    "subrogation_flag string, fraud_flag string, cat_event_name string, "
    "litigation_flag string, fnol_lag_days int, is_orphaned_claim string, "
    "created_date date, modified_date date, silver_load_date date"
)

# --- gold -----------------------------------------------------------------

SCD_COLUMNS = "scd_start_date date, scd_end_date date, is_current int"

DIM_COVERAGE = _struct(
    "coverage_id string, coverage_name string, line_of_business string, "
    "coverage_type string, min_limit decimal(15,2), max_limit decimal(15,2), "
    "min_deductible decimal(15,2), max_deductible decimal(15,2), "
    "effective_date date, is_active int, gold_load_date date"
)

DIM_AGENT = _struct(
    "agent_id string, agent_first_name string, agent_last_name string, "
    "agent_email string, agent_phone string, agency_name string, "
    "agency_city string, agency_state string, agency_zip string, "
    "license_number string, line_of_business string, is_active int, "
    "hire_date date, termination_date date, gold_load_date date"
)

DIM_CUSTOMER = _struct(
    "customer_id string, first_name string, last_name string, email string, "
    "phone string, date_of_birth date, gender string, address_street string, "
    "address_suite string, address_city string, address_state string, "
    "zip_code string, marital_status string, occupation string, "
    "credit_score int, risk_tier string, preferred_contact string, "
    "customer_since date, created_date date, modified_date date, "
    "gold_load_date date"
)

DIM_POLICY = _struct(
    "policy_id string, policy_number string, customer_id string, "
    "agent_id string, coverage_id string, line_of_business string, "
    "policy_status string, effective_date date, expiration_date date, "
    "policy_term_months int, annual_premium decimal(15,2), "
    "monthly_premium decimal(15,2), deductible decimal(15,2), "
    "coverage_limit decimal(15,2), payment_plan string, "
    "cancellation_date date, cancellation_reason string, "
    "underwriting_score int, risk_state string, "
    + SCD_COLUMNS + ", gold_load_date date"
)

FACT_CLAIMS = _struct(
    "claim_id string, claim_number string, policy_id string, "
    "customer_id string, agent_id string, coverage_id string, "
    "peril_type string, claim_status string, reserve_amount decimal(15,2), "
    "settlement_amount decimal(15,2), loss_date date, fnol_date date, "
    "reported_date date, close_date date, adjuster_id string, "
    "subrogation_flag string, fraud_flag string, cat_event_name string, "
    "litigation_flag string, fnol_lag_days int, is_orphaned_claim string, "
    + SCD_COLUMNS + ", gold_load_date date"
)

# Tracked columns of the Type 2 tables and the value a NULL is read as
# when comparing (None: compared null-safely as is).
POLICY_TRACKED = {"annual_premium": None, "policy_status": None, "coverage_limit": None}
CLAIM_TRACKED = {
    "claim_status": None,
    "reserve_amount": 0,
    "settlement_amount": 0,
    "fraud_flag": "N",
}

SILVER_SCHEMAS = {
    "silver_coverage": SILVER_COVERAGE,
    "silver_agent": SILVER_AGENT,
    "silver_customer": SILVER_CUSTOMER,
    "silver_policy": SILVER_POLICY,
    "silver_claims": SILVER_CLAIMS,
}

GOLD_SCHEMAS = {
    "dim_coverage": DIM_COVERAGE,
    "dim_agent": DIM_AGENT,
    "dim_customer": DIM_CUSTOMER,
    "dim_policy": DIM_POLICY,
    "fact_claims": FACT_CLAIMS,
}

SILVER_KEYS = {
    "silver_coverage": "coverage_id",
    "silver_agent": "agent_id",
    "silver_customer": "customer_id",
    "silver_policy": "policy_id",
    "silver_claims": "claim_id",
}

# Which gold table each silver table feeds.
GOLD_OF_SILVER = {
    "silver_coverage": "dim_coverage",
    "silver_agent": "dim_agent",
    "silver_customer": "dim_customer",
    "silver_policy": "dim_policy",
    "silver_claims": "fact_claims",
}
