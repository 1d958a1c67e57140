"""Silver table jobs: clean, type and keep the latest row per key.

Each entity has a ``prepare_*`` step that cleans every landed row (so a bad
value anywhere fails the load, as the strict casts demand) and keeps the
raw text in hidden ``_r_*`` columns for the final tie-break (of claims only
where cleaning changed it), and a ``*_order()`` that ranks rows newest first
with a full tie-break:

    change date (NULL last), landing time, then the raw values column by
    column as binary text (NULL lowest).

The silver tables are then one ``latest_per_key`` away.  The same prepared
rows feed the daily replay (:mod:`riskledger.plans.history`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.functions import cleanse as C
from riskledger.operators.dedup import gather, latest_per_key, newest_first
from riskledger.operators.merge import upsert_latest
from riskledger.operators.projection import conform_schema, filter_after_mark, flatten_paths, stamp_load_date
from riskledger.runtime import NEVER_LOADED
from riskledger.schemas import (
    AGENT_SOURCE_COLUMNS,
    AGENT_WIDTHS,
    CLAIM_SOURCE_COLUMNS,
    CLAIM_WIDTHS,
    CREDIT_SCORE_SENTINELS,
    CUSTOMER_PATHS,
    POLICY_SOURCE_COLUMNS,
    POLICY_WIDTHS,
    RESERVE_SENTINELS,
    SILVER_AGENT,
    SILVER_CLAIMS,
    SILVER_COVERAGE,
    SILVER_CUSTOMER,
    SILVER_POLICY,
    UNDERWRITING_SENTINELS,
)

RAW = "_r_"


def _raw(columns: list[str]) -> list[Column]:
    return [F.col(c).alias(RAW + c) for c in columns]


def _raw_order(columns: list[str]) -> list[Column]:
    return newest_first(*[RAW + c for c in columns])


def _keep_changed_text(cleaned: DataFrame, columns: list[str]) -> DataFrame:
    """Drops raw text that equals the cleaned value, so that a shuffle does not carry it twice."""
    return cleaned.withColumns({
        RAW + c: F.when(~F.col(RAW + c).eqNullSafe(F.col(c).cast("string")), F.col(RAW + c)) for c in columns
    })


def _changed_text_order(columns: list[str]) -> list[Column]:
    return newest_first(*[F.coalesce(RAW + c, F.col(c).cast("string")) for c in columns])


def _text(c: str, widths: dict[str, int]) -> Column:
    return C.cut(c, widths[c]) if c in widths else F.col(c)


def _batch(df: DataFrame) -> Column:
    if "batch_ts" in df.columns:
        return F.col("batch_ts").alias("_batch_ts")
    return F.lit(None).cast("timestamp").alias("_batch_ts")


# --- claims -----------------------------------------------------------------

def claim_order() -> list[Column]:
    """Newest first with a full tie-break."""
    return newest_first("modified_date", "_batch_ts") + _changed_text_order(CLAIM_SOURCE_COLUMNS)


def prepare_claims(raw: DataFrame, run_date: dt.date, on_error: str = "fail") -> DataFrame:
    """Cleans every landed claim row; keeps raw text and landing time for ranking."""
    w = CLAIM_WIDTHS

    def date(c):
        return C.parse_date(c, on_error).alias(c)

    def text(c):
        return _text(c, w).alias(c)

    def optional(c):
        return C.cut(C.blank_to_null(c), w[c]).alias(c)

    loss, fnol = C.parse_date("loss_date", on_error), C.parse_date("fnol_date", on_error)
    cleaned = raw.select(
        text("claim_id"), text("claim_number"), text("policy_id"),
        date("loss_date"), date("fnol_date"), date("reported_date"),
        text("peril_type"), text("loss_description"), text("claim_status"),
        C.parse_money("reserve_amount", RESERVE_SENTINELS, on_error).alias("reserve_amount"),
        C.parse_money("settlement_amount", RESERVE_SENTINELS, on_error).alias("settlement_amount"),
        date("close_date"), optional("adjuster_id"), optional("adjuster_notes"),
        text("subrogation_flag"), text("fraud_flag"), optional("cat_event_name"), text("litigation_flag"),
        C.lag_days(loss, fnol).alias("fnol_lag_days"),
        C.flag_key_prefix(_text("policy_id", w), "POL9").alias("is_orphaned_claim"),
        date("created_date"), date("modified_date"),
        F.lit(run_date).alias("silver_load_date"),
        _batch(raw), (~C.is_blank("claim_id")).alias("_has_key"), *_raw(CLAIM_SOURCE_COLUMNS),
    )
    return _keep_changed_text(cleaned, CLAIM_SOURCE_COLUMNS)


# --- policies ---------------------------------------------------------------

def policy_order() -> list[Column]:
    """Newest first with a full tie-break."""
    return newest_first("modified_date", "_batch_ts") + _raw_order(POLICY_SOURCE_COLUMNS)


def prepare_policies(raw: DataFrame, run_date: dt.date, on_error: str = "fail") -> DataFrame:
    """Cleans every landed policy row; keeps raw text and landing time for ranking."""
    w = POLICY_WIDTHS

    def date(c):
        return C.parse_date(c, on_error).alias(c)

    def text(c):
        return _text(c, w).alias(c)

    def money(c):
        return C.parse_money(c, ("",), on_error).alias(c)

    return raw.select(
        text("policy_id"), text("policy_number"), text("customer_id"), text("agent_id"),
        text("coverage_id"), text("line_of_business"), text("policy_status"),
        date("effective_date"), date("expiration_date"),
        C.parse_int("policy_term_months", ("",), on_error).alias("policy_term_months"),
        money("annual_premium"), money("monthly_premium"), money("deductible"), money("coverage_limit"),
        text("payment_plan"), date("cancellation_date"),
        C.cut(C.blank_to_null("cancellation_reason"), w["cancellation_reason"]).alias("cancellation_reason"),
        C.parse_truncated_int("underwriting_score", UNDERWRITING_SENTINELS, on_error).alias("underwriting_score"),
        text("risk_state"), date("created_date"), date("modified_date"),
        F.lit(run_date).alias("silver_load_date"),
        _batch(raw), (~C.is_blank("policy_id")).alias("_has_key"), *_raw(POLICY_SOURCE_COLUMNS),
    )


# --- customers --------------------------------------------------------------

CUSTOMER_FLAT = [flat for _, flat in CUSTOMER_PATHS]
def customer_order() -> list[Column]:
    """Newest first with a full tie-break."""
    return newest_first("modified_date") + _raw_order(CUSTOMER_FLAT)


def flatten_customers(docs: DataFrame) -> DataFrame:
    """Maps each document path to its flat text column; a missing object gives NULLs."""
    return flatten_paths(docs, CUSTOMER_PATHS)


def prepare_customers(
    docs: DataFrame, run_date: dt.date, on_error: str = "fail", keep: Sequence[str] = ()
) -> DataFrame:
    """Flattens and cleans every customer document; keeps raw text for ranking, and the columns ``keep``."""
    flat = flatten_paths(docs, [*CUSTOMER_PATHS, *[(c, c) for c in keep]])

    def date(c):
        return C.parse_date(c, on_error).alias(c)

    return flat.select(
        "customer_id", "first_name", "last_name", "email",
        C.format_phone("phone").alias("phone"), date("date_of_birth"), "gender",
        "address_street", "address_suite",
        C.sentence_case("address_city").alias("address_city"),
        C.normalize_state("address_state").alias("address_state"),
        C.normalize_zip("zip_code").alias("zip_code"),
        "marital_status", "occupation",
        C.parse_int("credit_score", CREDIT_SCORE_SENTINELS, on_error).alias("credit_score"),
        "risk_tier", "preferred_contact", date("customer_since"), "source_system",
        date("created_date"), date("modified_date"),
        F.lit(run_date).alias("silver_load_date"),
        (~C.is_blank("customer_id")).alias("_has_key"), *_raw(CUSTOMER_FLAT), *keep,
    )


# --- agents -----------------------------------------------------------------

def agent_order() -> list[Column]:
    """Newest first with a full tie-break."""
    return newest_first("modified_date") + _raw_order(AGENT_SOURCE_COLUMNS)


def prepare_agents(
    raw: DataFrame, run_date: dt.date, on_error: str = "fail", keep: Sequence[str] = ()
) -> DataFrame:
    """Cleans every agent row; keeps raw text for ranking, and the columns ``keep``."""
    w = AGENT_WIDTHS

    def date(c):
        return C.parse_date(c, on_error).alias(c)

    def text(c):
        return _text(c, w).alias(c)

    return raw.select(
        text("agent_id"), text("agent_first_name"), text("agent_last_name"), "agent_email",
        C.format_phone("agent_phone").alias("agent_phone"),
        text("agency_name"), text("agency_city"), text("agency_state"), text("agency_zip"),
        text("license_number"), text("licensed_states"), text("line_of_business"),
        date("hire_date"), date("termination_date"),
        C.parse_flag("is_active").alias("is_active"),
        C.parse_int("ytd_policies_written", ("",), on_error).alias("ytd_policies_written"),
        C.parse_money("ytd_premium_written", ("",), on_error).alias("ytd_premium_written"),
        date("created_date"), date("modified_date"),
        F.lit(run_date).alias("silver_load_date"),
        (~C.is_blank("agent_id")).alias("_has_key"), *_raw(AGENT_SOURCE_COLUMNS), *keep,
    )


# --- table jobs -------------------------------------------------------------


def _latest(prepared: DataFrame, key: str, order, schema, mark: dt.date | None) -> DataFrame:
    rows = prepared.where("_has_key")
    if mark is not None:
        rows = filter_after_mark(rows, "modified_date", mark)
    return latest_per_key(gather(rows, key), [key], order).select(*schema.fieldNames())


CLAIM_DATE_COLUMNS = ["loss_date", "fnol_date", "reported_date", "close_date", "created_date", "modified_date"]
CLAIM_MONEY_COLUMNS = ["reserve_amount", "settlement_amount"]
POLICY_MONEY_COLUMNS = ["annual_premium", "monthly_premium", "deductible", "coverage_limit"]


def silver_claims(
    raw: DataFrame,
    run_date: dt.date,
    mark: dt.date = NEVER_LOADED,
    target: DataFrame | None = None,
    skip_unparseable: bool = False,
) -> DataFrame:
    """Silver claims: claim changes later than ``mark``, newest row per claim.

    With a stored ``target`` the changes are upserted into it (incoming rows
    win ties on the change date); stored rows keep their load date.  An
    unparseable date or amount fails the load, unless ``skip_unparseable``
    sets such rows aside (see the quarantine report) and loads the rest.
    """
    if skip_unparseable:
        bad = C.unparseable_columns(raw.columns, CLAIM_DATE_COLUMNS, CLAIM_MONEY_COLUMNS, RESERVE_SENTINELS)
        raw = raw.where(bad == F.lit(""))
    prepared = prepare_claims(raw, run_date)
    if target is None:
        return _latest(prepared, "claim_id", claim_order(), SILVER_CLAIMS, mark)
    incoming = filter_after_mark(prepared.where("_has_key"), "modified_date", mark)
    return upsert_latest(target, incoming, ["claim_id"], "modified_date", claim_order()[1:])


def silver_policy(
    raw: DataFrame, run_date: dt.date, mark: dt.date = NEVER_LOADED, target: DataFrame | None = None
) -> DataFrame:
    """Silver policies: policy changes later than ``mark``, newest row per policy."""
    prepared = prepare_policies(raw, run_date)
    if target is None:
        return _latest(prepared, "policy_id", policy_order(), SILVER_POLICY, mark)
    incoming = filter_after_mark(prepared.where("_has_key"), "modified_date", mark)
    return upsert_latest(target, incoming, ["policy_id"], "modified_date", policy_order()[1:])


def silver_customer(
    docs: DataFrame, run_date: dt.date, mark: dt.date = NEVER_LOADED, target: DataFrame | None = None
) -> DataFrame:
    """Silver customers: flattened documents later than ``mark``, newest per id.

    Every row of the result, stored or new, is stamped with ``run_date``.
    """
    prepared = prepare_customers(docs, run_date)
    if target is None:
        return _latest(prepared, "customer_id", customer_order(), SILVER_CUSTOMER, mark)
    incoming = filter_after_mark(prepared.where("_has_key"), "modified_date", mark)
    merged = upsert_latest(target, incoming, ["customer_id"], "modified_date", customer_order()[1:])
    return stamp_load_date(merged, "silver_load_date", run_date)


def silver_agent(raw: DataFrame, run_date: dt.date) -> DataFrame:
    """Silver agents: full rebuild from the snapshot, newest row per agent."""
    return _latest(prepare_agents(raw, run_date), "agent_id", agent_order(), SILVER_AGENT, None)


def silver_coverage(raw: DataFrame, run_date: dt.date) -> DataFrame:
    """Silver coverage: typed and stamped, every row kept."""
    return conform_schema(stamp_load_date(raw, "silver_load_date", run_date), SILVER_COVERAGE)


# --- reference SQL (DuckDB) for the single-run silver tables -----------------
# Each states what the table holds from the raw views, for comparison in tests.


def _sql_date(c: str) -> str:
    return f"CAST(NULLIF(TRIM({c}), '') AS DATE)"


def _sql_money(c: str, sentinels: list[str]) -> str:
    words = ", ".join(f"'{s}'" for s in sentinels)
    return f"CASE WHEN {c} IS NULL OR UPPER(TRIM({c})) IN ({words}) THEN NULL ELSE CAST(TRIM({c}) AS DECIMAL(15,2)) END"


def _sql_raw_order(columns: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in columns)


def _sql_raw_columns(columns: list[str]) -> str:
    return ", ".join(f"{c} AS _r_{c}" for c in columns)


# Every landed claim row cleaned, with its landing time, landing day (UTC), key flag and raw text.
CLAIMS_CLEANED_SQL = f"""
SELECT
  SUBSTRING(claim_id, 1, 15) AS claim_id, SUBSTRING(claim_number, 1, 25) AS claim_number,
  SUBSTRING(policy_id, 1, 15) AS policy_id,
  {_sql_date('loss_date')} AS loss_date, {_sql_date('fnol_date')} AS fnol_date,
  {_sql_date('reported_date')} AS reported_date,
  SUBSTRING(peril_type, 1, 50) AS peril_type, SUBSTRING(loss_description, 1, 200) AS loss_description,
  SUBSTRING(claim_status, 1, 20) AS claim_status,
  {_sql_money('reserve_amount', RESERVE_SENTINELS)} AS reserve_amount,
  {_sql_money('settlement_amount', RESERVE_SENTINELS)} AS settlement_amount,
  {_sql_date('close_date')} AS close_date,
  CASE WHEN TRIM(adjuster_id) <> '' THEN SUBSTRING(adjuster_id, 1, 10) END AS adjuster_id,
  CASE WHEN TRIM(adjuster_notes) <> '' THEN SUBSTRING(adjuster_notes, 1, 300) END AS adjuster_notes,
  SUBSTRING(subrogation_flag, 1, 1) AS subrogation_flag, SUBSTRING(fraud_flag, 1, 1) AS fraud_flag,
  CASE WHEN TRIM(cat_event_name) <> '' THEN SUBSTRING(cat_event_name, 1, 50) END AS cat_event_name,
  SUBSTRING(litigation_flag, 1, 1) AS litigation_flag,
  CAST({_sql_date('fnol_date')} - {_sql_date('loss_date')} AS INTEGER) AS fnol_lag_days,
  CASE WHEN SUBSTRING(policy_id, 1, 15) LIKE 'POL9%' THEN 'Y' ELSE 'N' END AS is_orphaned_claim,
  {_sql_date('created_date')} AS created_date, {_sql_date('modified_date')} AS modified_date,
  batch_ts AS _batch_ts, CAST(batch_ts AT TIME ZONE 'UTC' AS DATE) AS _day,
  COALESCE(TRIM(claim_id) <> '', FALSE) AS _has_key, {_sql_raw_columns(CLAIM_SOURCE_COLUMNS)}
FROM claims
"""

CLAIM_COLUMNS_SQL = ", ".join(f.name for f in SILVER_CLAIMS.fields if f.name != "silver_load_date")
CLAIM_ORDER_SQL = "modified_date DESC NULLS LAST, _batch_ts DESC NULLS LAST, " + _sql_raw_order(
    ["_r_" + c for c in CLAIM_SOURCE_COLUMNS]
)

SILVER_CLAIMS_SQL = f"""
SELECT {CLAIM_COLUMNS_SQL}, DATE '2025-02-01' AS silver_load_date FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY {CLAIM_ORDER_SQL}) AS _rank
  FROM ({CLAIMS_CLEANED_SQL}) WHERE _has_key AND modified_date > DATE '1900-01-01'
) WHERE _rank = 1
"""


def _sql_cut(c: str, widths: dict[str, int]) -> str:
    return f"SUBSTRING({c}, 1, {widths[c]})" if c in widths else c


def _sql_int(c: str, sentinels: list[str]) -> str:
    words = ", ".join(f"'{s}'" for s in sentinels)
    return f"CASE WHEN {c} IS NULL OR UPPER(TRIM({c})) IN ({words}) THEN NULL ELSE CAST(TRIM({c}) AS INTEGER) END"


# Every landed policy row cleaned, with its landing time, landing day (UTC), key flag and raw text.
POLICIES_CLEANED_SQL = f"""
SELECT
  {_sql_cut('policy_id', POLICY_WIDTHS)} AS policy_id, {_sql_cut('policy_number', POLICY_WIDTHS)} AS policy_number,
  {_sql_cut('customer_id', POLICY_WIDTHS)} AS customer_id, {_sql_cut('agent_id', POLICY_WIDTHS)} AS agent_id,
  {_sql_cut('coverage_id', POLICY_WIDTHS)} AS coverage_id, {_sql_cut('line_of_business', POLICY_WIDTHS)} AS line_of_business,
  {_sql_cut('policy_status', POLICY_WIDTHS)} AS policy_status,
  {_sql_date('effective_date')} AS effective_date, {_sql_date('expiration_date')} AS expiration_date,
  {_sql_int('policy_term_months', [''])} AS policy_term_months,
  {_sql_money('annual_premium', [''])} AS annual_premium, {_sql_money('monthly_premium', [''])} AS monthly_premium,
  {_sql_money('deductible', [''])} AS deductible, {_sql_money('coverage_limit', [''])} AS coverage_limit,
  {_sql_cut('payment_plan', POLICY_WIDTHS)} AS payment_plan, {_sql_date('cancellation_date')} AS cancellation_date,
  CASE WHEN TRIM(cancellation_reason) <> '' THEN SUBSTRING(cancellation_reason, 1, 50) END AS cancellation_reason,
  CASE WHEN underwriting_score IS NULL OR UPPER(TRIM(underwriting_score)) IN ('N/A', 'UNKNOWN', '') THEN NULL
       ELSE CAST(TRUNC(CAST(TRIM(underwriting_score) AS DOUBLE)) AS INTEGER) END AS underwriting_score,
  {_sql_cut('risk_state', POLICY_WIDTHS)} AS risk_state,
  {_sql_date('created_date')} AS created_date, {_sql_date('modified_date')} AS modified_date,
  batch_ts AS _batch_ts, CAST(batch_ts AT TIME ZONE 'UTC' AS DATE) AS _day,
  COALESCE(TRIM(policy_id) <> '', FALSE) AS _has_key, {_sql_raw_columns(POLICY_SOURCE_COLUMNS)}
FROM policies
"""

POLICY_COLUMNS_SQL = ", ".join(f.name for f in SILVER_POLICY.fields if f.name != "silver_load_date")
POLICY_ORDER_SQL = "modified_date DESC NULLS LAST, _batch_ts DESC NULLS LAST, " + _sql_raw_order(
    ["_r_" + c for c in POLICY_SOURCE_COLUMNS]
)

SILVER_POLICY_SQL = f"""
SELECT {POLICY_COLUMNS_SQL}, DATE '2025-02-01' AS silver_load_date FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY policy_id ORDER BY {POLICY_ORDER_SQL}) AS _rank
  FROM ({POLICIES_CLEANED_SQL}) WHERE _has_key AND modified_date > DATE '1900-01-01'
) WHERE _rank = 1
"""


def _sql_phone(c: str) -> str:
    s = f"REPLACE(REPLACE(REPLACE(REPLACE(REPLACE(REPLACE({c}, ' ', ''), '-', ''), '.', ''), '+', ''), '(', ''), ')', '')"
    padded = f"(REPEAT(' ', GREATEST(0, 10 - LENGTH({s}))) || {s})"
    last10 = f"RIGHT({padded}, 10)"
    return (
        f"CASE WHEN {c} IS NULL OR TRIM({c}) = '' THEN NULL ELSE "
        f"'(' || TRIM(SUBSTRING({last10}, 1, 3)) || ') ' || TRIM(SUBSTRING({last10}, 4, 3)) || '-' || "
        f"TRIM(SUBSTRING({last10}, 7, 4)) END"
    )


_CUSTOMER_FLAT_SQL = ", ".join(
    f"{'d.' + path} AS {flat}" for path, flat in CUSTOMER_PATHS
)

SILVER_CUSTOMER_SQL = f"""
WITH flat AS (SELECT {_CUSTOMER_FLAT_SQL} FROM customer_docs d)
SELECT * EXCLUDE (_rank) FROM (
  SELECT customer_id, first_name, last_name, email, {_sql_phone('phone')} AS phone,
    {_sql_date('date_of_birth')} AS date_of_birth, gender, address_street, address_suite,
    UPPER(SUBSTRING(TRIM(address_city), 1, 1)) || LOWER(SUBSTRING(TRIM(address_city), 2)) AS address_city,
    UPPER(TRIM(address_state)) AS address_state,
    CASE WHEN zip_code IS NULL OR TRIM(zip_code) = '' THEN NULL
         ELSE SUBSTRING(REPLACE(REPLACE(zip_code, '-', ''), ' ', ''), 1, 5) END AS zip_code,
    marital_status, occupation, {_sql_int('credit_score', CREDIT_SCORE_SENTINELS)} AS credit_score,
    risk_tier, preferred_contact, {_sql_date('customer_since')} AS customer_since, source_system,
    {_sql_date('created_date')} AS created_date, {_sql_date('modified_date')} AS modified_date,
    DATE '2025-02-01' AS silver_load_date,
    ROW_NUMBER() OVER (
      PARTITION BY customer_id
      ORDER BY {_sql_date('modified_date')} DESC NULLS LAST, {_sql_raw_order(CUSTOMER_FLAT)}
    ) AS _rank
  FROM flat
  WHERE TRIM(customer_id) <> '' AND {_sql_date('modified_date')} > DATE '1900-01-01'
) WHERE _rank = 1
"""

SILVER_AGENT_SQL = f"""
SELECT * EXCLUDE (_rank) FROM (
  SELECT
    {_sql_cut('agent_id', AGENT_WIDTHS)} AS agent_id, {_sql_cut('agent_first_name', AGENT_WIDTHS)} AS agent_first_name,
    {_sql_cut('agent_last_name', AGENT_WIDTHS)} AS agent_last_name, agent_email, {_sql_phone('agent_phone')} AS agent_phone,
    {_sql_cut('agency_name', AGENT_WIDTHS)} AS agency_name, {_sql_cut('agency_city', AGENT_WIDTHS)} AS agency_city,
    {_sql_cut('agency_state', AGENT_WIDTHS)} AS agency_state, {_sql_cut('agency_zip', AGENT_WIDTHS)} AS agency_zip,
    {_sql_cut('license_number', AGENT_WIDTHS)} AS license_number, {_sql_cut('licensed_states', AGENT_WIDTHS)} AS licensed_states,
    {_sql_cut('line_of_business', AGENT_WIDTHS)} AS line_of_business,
    {_sql_date('hire_date')} AS hire_date, {_sql_date('termination_date')} AS termination_date,
    CASE WHEN UPPER(TRIM(is_active)) = 'TRUE' THEN 1 ELSE 0 END AS is_active,
    {_sql_int('ytd_policies_written', [''])} AS ytd_policies_written,
    {_sql_money('ytd_premium_written', [''])} AS ytd_premium_written,
    {_sql_date('created_date')} AS created_date, {_sql_date('modified_date')} AS modified_date,
    DATE '2025-02-01' AS silver_load_date,
    ROW_NUMBER() OVER (
      PARTITION BY {_sql_cut('agent_id', AGENT_WIDTHS)}
      ORDER BY {_sql_date('modified_date')} DESC NULLS LAST, {_sql_raw_order(AGENT_SOURCE_COLUMNS)}
    ) AS _rank
  FROM agents
  WHERE TRIM(agent_id) <> ''
) WHERE _rank = 1
"""

SILVER_COVERAGE_SQL = """
SELECT coverage_id, coverage_name, line_of_business, coverage_type, min_limit, max_limit, min_deductible,
       max_deductible, effective_date, is_active, policy_admin_code, created_date, modified_date,
       DATE '2025-02-01' AS silver_load_date
FROM coverages
"""


def _since_mark_sql(sql: str, name: str) -> str:
    mark = (f"COALESCE((SELECT CAST(last_load_date AT TIME ZONE 'UTC' AS DATE) FROM load_marks "
            f"WHERE table_name = '{name}'), DATE '1900-01-01')")
    return sql.replace("modified_date > DATE '1900-01-01'", f"modified_date > {mark}")


SILVER_CLAIMS_SINCE_MARK_SQL = _since_mark_sql(SILVER_CLAIMS_SQL, "silver_claims")
SILVER_CUSTOMER_SINCE_MARK_SQL = _since_mark_sql(SILVER_CUSTOMER_SQL, "silver_customer")
