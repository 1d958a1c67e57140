"""Quality gates, profiles, reconciliation and defect counts.

The bronze gate passes or fails each landed entity before its silver load;
the silver gate does the same before gold.  Failed checks are appended to
a validation log with a deterministic id, so a rerun adds no duplicates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.functions.cleanse import is_blank
from riskledger.operators.dedup import union_batches
from riskledger.operators.quality import key_metrics, profile_table, to_long
from riskledger.plans.silver import flatten_customers
from riskledger.schemas import (
    CLAIM_WIDTHS,
    CREDIT_SCORE_SENTINELS,
    GOLD_OF_SILVER,
    POLICY_WIDTHS,
    RESERVE_SENTINELS,
    SILVER_KEYS,
    UNDERWRITING_SENTINELS,
    VALIDATION_LOG,
)

# Bronze entity -> its key column in the landed data.
BRONZE_KEYS = {
    "coverage": "coverage_id",
    "agent": "agent_id",
    "customer": "id",
    "policy": "policy_id",
    "claims": "claim_id",
}

# Bronze entity -> the silver table it loads.
SILVER_OF_BRONZE = {
    "coverage": "silver_coverage",
    "agent": "silver_agent",
    "customer": "silver_customer",
    "policy": "silver_policy",
    "claims": "silver_claims",
}


def validate_bronze(frames: Mapping[str, DataFrame]) -> DataFrame:
    """``PASS``/``FAIL`` per bronze entity.

    Fails on an empty table or any NULL or blank key; a policy also fails on
    a NULL or blank ``customer_id``.  Duplicates never fail.
    """
    rows = []
    for entity, df in frames.items():
        extra = F.count_if(is_blank("customer_id")) if entity == "policy" else F.lit(0)
        prof = df.agg(*key_metrics(BRONZE_KEYS[entity]), extra.cast("long").alias("_extra_fail"))
        status = F.when(
            (F.col("row_count") == 0) | (F.col("null_pk") > 0) | (F.col("_extra_fail") > 0), F.lit("FAIL")
        ).otherwise(F.lit("PASS"))
        rows.append(
            prof.select(
                F.lit(entity).alias("table_name"), "row_count", "null_pk", "duplicate_pk", status.alias("check_status")
            )
        )
    return union_batches(*rows)


def validate_silver(frames: Mapping[str, DataFrame]) -> DataFrame:
    """``PASS``/``FAIL`` per silver table: fails when empty or holding a blank key."""
    rows = []
    for name, df in frames.items():
        key = SILVER_KEYS[name]
        prof = df.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(is_blank(key)).cast("long").alias("null_pk"))
        status = F.when((F.col("row_count") == 0) | (F.col("null_pk") > 0), F.lit("FAIL")).otherwise(F.lit("PASS"))
        rows.append(prof.select(F.lit(name).alias("table_name"), "row_count", "null_pk", status.alias("check_status")))
    return union_batches(*rows)


def validation_failures(
    bronze: DataFrame | None, silver: DataFrame | None, run_id: str | Column, run_ts: dt.datetime
) -> DataFrame:
    """One log record per failed check: bronze entities, and silver tables under their gold name.

    ``run_id`` may be a column, where the checks are those of several runs.
    """
    run = run_id if isinstance(run_id, Column) else F.lit(run_id)
    parts = []
    if bronze is not None:
        parts.append(
            bronze.where(F.col("check_status") == "FAIL").select(
                run.alias("run_id"),
                F.lit("BRONZE").alias("layer"),
                F.col("table_name"),
                F.lit("Bronze Validation").alias("check_name"),
                F.lit("row_count > 0 and no NULL or blank key").alias("expected_value"),
                F.concat_ws(" ", F.lit("row_count="), F.col("row_count").cast("string"),
                            F.lit("null_pk="), F.col("null_pk").cast("string")).alias("actual_value"),
            )
        )
    if silver is not None:
        gold_name = F.create_map(*[x for kv in GOLD_OF_SILVER.items() for x in map(F.lit, kv)])
        parts.append(
            silver.where(F.col("check_status") == "FAIL").select(
                run.alias("run_id"),
                F.lit("GOLD").alias("layer"),
                gold_name[F.col("table_name")].alias("table_name"),
                F.lit("Silver Validation").alias("check_name"),
                F.lit("row_count > 0 and no NULL or blank key").alias("expected_value"),
                F.concat_ws(" ", F.lit("row_count="), F.col("row_count").cast("string"),
                            F.lit("null_pk="), F.col("null_pk").cast("string")).alias("actual_value"),
            )
        )
    failed = union_batches(*parts)
    log_id = F.xxhash64("run_id", F.col("layer"), F.col("table_name"), F.col("check_name"))
    return failed.select(
        log_id.alias("log_id"),
        "run_id",
        "layer",
        "table_name",
        "check_name",
        F.lit("FAIL").alias("check_status"),
        "expected_value",
        "actual_value",
        F.concat(F.col("check_name"), F.lit(" failed for "), F.col("table_name")).alias("error_message"),
        F.lit(run_ts).cast("timestamp").alias("logged_at"),
    )


def append_to_log(spark: SparkSession, records: DataFrame, log_path: str) -> DataFrame:
    """Appends records whose ``log_id`` is not logged yet; returns what was appended.

    A run has at most one record per table and layer, so the new ids are
    few and are taken to the driver to name what this run appended.
    """
    from riskledger.sources.tables import path_exists

    if path_exists(spark, log_path):
        logged = spark.read.schema(VALIDATION_LOG).parquet(log_path).select("log_id")
        records = records.join(logged, "log_id", "left_anti")
    new_ids = [r["log_id"] for r in records.select("log_id").collect()]
    if new_ids:
        records.where(F.col("log_id").isin(new_ids)).write.mode("append").parquet(log_path)
        return spark.read.schema(VALIDATION_LOG).parquet(log_path).where(F.col("log_id").isin(new_ids))
    return spark.createDataFrame([], VALIDATION_LOG)


def profile_bronze(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Long-format profile of every bronze table: key metrics and NULL-or-blank counts."""
    parts = []
    for entity, df in frames.items():
        if entity == "customer":
            df = flatten_customers(df)
            key = "customer_id"
        else:
            key = BRONZE_KEYS[entity]
        parts.append(to_long(profile_table(df, key), {"table_name": entity}))
    return union_batches(*parts).select("table_name", "metric", F.col("metric_value").cast("long"))


def check_source_constraints(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Primary-key, NOT NULL and text-width violations of landed policies and claims."""
    specs = [
        ("policies", policies, "policy_id", ["policy_id", "policy_number", "customer_id"], POLICY_WIDTHS),
        ("claims", claims, "claim_id", ["claim_id", "claim_number", "policy_id"], CLAIM_WIDTHS),
    ]
    parts = []
    for table, df, key, required, widths in specs:
        metrics = [(F.count(F.lit(1)) - F.count_distinct(key)).alias(f"{key}|primary_key")]
        metrics += [F.count_if(F.col(c).isNull()).cast("long").alias(f"{c}|not_null") for c in required]
        metrics += [F.count_if(F.length(c) > w).cast("long").alias(f"{c}|width") for c, w in widths.items()]
        long = to_long(df.agg(*metrics), {"table_name": table}, "violations")
        parts.append(long)
    out = union_batches(*parts).where(F.col("violations") > 0)
    name_rule = F.split(F.col("metric"), r"\|")
    return out.select(
        "table_name", name_rule[0].alias("column_name"), name_rule[1].alias("rule"), F.col("violations").cast("long")
    )


def load_reconciliation(bronze: Mapping[str, DataFrame], silver: Mapping[str, DataFrame]) -> DataFrame:
    """Per entity: bronze rows, distinct non-blank keys and silver rows.

    Bronze keys and silver rows are stacked and counted in one aggregate.
    """
    parts = []
    for entity, df in bronze.items():
        key = F.col(BRONZE_KEYS[entity])
        stacked = df.select(F.lit(True).alias("_bronze"), key.alias("_key")).unionByName(
            silver[SILVER_OF_BRONZE[entity]].select(F.lit(False).alias("_bronze"), F.lit(None).cast("string").alias("_key"))
        )
        counted = stacked.agg(
            F.count_if("_bronze").cast("long").alias("bronze_rows"),
            F.count_distinct(F.when(F.col("_bronze") & ~is_blank("_key"), F.col("_key"))).alias("distinct_keys"),
            F.count_if(~F.col("_bronze")).cast("long").alias("silver_rows"),
        )
        parts.append(counted.select(F.lit(entity).alias("entity"), "bronze_rows", "distinct_keys", "silver_rows"))
    return union_batches(*parts)


def orphan_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Silver claims whose policy id matches no silver policy (exact comparison)."""
    known = policies.select("policy_id")
    return claims.join(known, "policy_id", "left_anti").select("claim_id", "policy_id", "claim_status", "is_orphaned_claim")


def claims_on_cancelled_policies(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Silver claims on policies whose latest status is exactly ``Cancelled``."""
    cancelled = policies.where(F.col("policy_status") == "Cancelled").select("policy_id", "cancellation_date")
    return claims.join(cancelled, "policy_id").select(
        "claim_id", "policy_id", "claim_status", "loss_date", "cancellation_date"
    )


def defect_census(
    docs: DataFrame, policies_raw: DataFrame, claims_raw: DataFrame, orphans: DataFrame, on_cancelled: DataFrame
) -> DataFrame:
    """Counts of the eight known kinds of dirty data, one row per issue."""

    def sentinel(c, words):
        return F.upper(F.trim(F.col(c))).isin([w for w in words if w])

    cust = docs.agg(
        (F.count(F.lit(1)) - F.count_distinct("id")).alias("duplicate_records"),
        F.count_if(is_blank("phone")).cast("long").alias("null_phone"),
        F.count_if(is_blank(F.col("address.zipcode"))).cast("long").alias("null_zip"),
        F.count_if(sentinel("profile.creditScore", CREDIT_SCORE_SENTINELS)).cast("long").alias("invalid_credit_score"),
    )
    tagged = union_batches(
        orphans.select(F.lit("orphaned_claims").alias("_issue"), F.lit(None).cast("string").alias("reserve_amount")),
        on_cancelled.select(F.lit("cancelled_policy_claims").alias("_issue"), F.lit(None).cast("string").alias("reserve_amount")),
        claims_raw.select(F.lit("raw").alias("_issue"), "reserve_amount"),
    )
    claims = tagged.agg(
        F.count_if(F.col("_issue") == "orphaned_claims").cast("long").alias("orphaned_claims"),
        F.count_if(F.col("_issue") == "cancelled_policy_claims").cast("long").alias("cancelled_policy_claims"),
        F.count_if((F.col("_issue") == "raw") & sentinel("reserve_amount", RESERVE_SENTINELS)).cast("long").alias("null_reserve"),
    )
    policy = policies_raw.agg(
        F.count_if(sentinel("underwriting_score", UNDERWRITING_SENTINELS)).cast("long").alias("invalid_underwriting_score")
    )
    parts = [
        to_long(cust, {"table_name": "customer"}, "issue_count"),
        to_long(claims, {"table_name": "claims"}, "issue_count"),
        to_long(policy, {"table_name": "policy"}, "issue_count"),
    ]
    return union_batches(*parts).select("table_name", F.col("metric").alias("issue"), F.col("issue_count").cast("long"))


def duplicate_customer_documents(docs: DataFrame) -> DataFrame:
    """Customer ids in more than one document, with document and version counts."""
    whole = F.struct(*[F.col(c) for c in docs.columns])
    modified = F.col("meta.modifiedDate").try_cast("date")
    return (
        docs.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("customer_id"))
        .agg(
            F.count(F.lit(1)).alias("doc_count"),
            F.count_distinct(whole).alias("version_count"),
            F.max(modified).alias("latest_modified"),
        )
        .where(F.col("doc_count") > 1)
    )


def quarantine_bad_rows(raw: DataFrame, date_columns: list[str], money_columns: list[str], sentinels) -> DataFrame:
    """Landed rows whose dates or amounts cannot be parsed, with the failing columns.

    A date is bad when it is neither NULL, blank nor a valid ISO date; an
    amount when it is neither NULL, a sentinel nor a decimal number.
    ``bad_columns`` lists the failing columns in table order.
    """
    from riskledger.functions.cleanse import unparseable_columns

    bad_columns = unparseable_columns(raw.columns, date_columns, money_columns, sentinels)
    return raw.select("claim_id", "batch_ts", bad_columns.alias("bad_columns")).where(F.col("bad_columns") != "")


def late_arriving_changes(batches: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows whose change date is not later than the mark in force when they landed.

    The mark of a landing day is the greatest change date landed on earlier
    days; such rows are silently skipped by a strict-mark daily load.
    """
    from riskledger.functions.cleanse import parse_date
    from riskledger.operators.history import with_load_marks
    from riskledger.runtime import utc_date

    rows = batches.select(
        F.col(key).alias("record_id"),
        parse_date("modified_date", "null").alias("modified_date"),
        "batch_ts",
        utc_date("batch_ts").alias("_day"),
    )
    marked = with_load_marks(rows, "_day", "modified_date", initial=None)
    late = marked.where(F.col("modified_date").isNotNull() & (F.col("modified_date") <= F.col("mark_date")))
    return late.select(F.lit(table_name).alias("table_name"), "record_id", "modified_date", "batch_ts", "mark_date")


# --- reference SQL (DuckDB) over the raw views ------------------------------------


def _with_silver(body: str) -> str:
    from riskledger.plans.reports import _with_silver as with_silver

    return with_silver(body)


def _blank(c: str) -> str:
    return f"({c} IS NULL OR TRIM({c}) = '')"


def _bronze_profile_sql(entity: str, table: str, key: str, extra_fail: str = "FALSE") -> str:
    return f"""
SELECT '{entity}' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE {_blank(key)}) AS null_pk,
       COUNT(*) - COUNT(DISTINCT {key}) AS duplicate_pk,
       CASE WHEN COUNT(*) = 0 OR COUNT(*) FILTER (WHERE {_blank(key)}) > 0 OR {extra_fail} THEN 'FAIL' ELSE 'PASS' END
         AS check_status
FROM {table}"""


VALIDATE_BRONZE_SQL = " UNION ALL ".join([
    _bronze_profile_sql("coverage", "coverages", "coverage_id"),
    _bronze_profile_sql("agent", "agents", "agent_id"),
    _bronze_profile_sql("customer", "customer_docs", "id"),
    _bronze_profile_sql("policy", "policies", "policy_id", f"COUNT(*) FILTER (WHERE {_blank('customer_id')}) > 0"),
    _bronze_profile_sql("claims", "claims", "claim_id"),
])

VALIDATE_SILVER_SQL = _with_silver(" UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE {_blank(k)}) AS null_pk,
       CASE WHEN COUNT(*) = 0 OR COUNT(*) FILTER (WHERE {_blank(k)}) > 0 THEN 'FAIL' ELSE 'PASS' END AS check_status
FROM {t}""" for t, k in SILVER_KEYS.items()
))

ORPHAN_CLAIMS_SQL = _with_silver("""
SELECT claim_id, policy_id, claim_status, is_orphaned_claim FROM silver_claims c
WHERE NOT EXISTS (SELECT 1 FROM silver_policy p WHERE p.policy_id = c.policy_id)""")

CLAIMS_ON_CANCELLED_POLICIES_SQL = _with_silver("""
SELECT c.claim_id, c.policy_id, c.claim_status, c.loss_date, p.cancellation_date
FROM silver_claims c JOIN silver_policy p ON p.policy_id = c.policy_id WHERE p.policy_status = 'Cancelled'""")

DEFECT_CENSUS_SQL = _with_silver("""
SELECT 'customer' AS table_name, 'duplicate_records' AS issue, COUNT(*) - COUNT(DISTINCT id) AS issue_count FROM customer_docs
UNION ALL SELECT 'customer', 'null_phone', COUNT(*) FILTER (WHERE phone IS NULL OR TRIM(phone) = '') FROM customer_docs
UNION ALL SELECT 'customer', 'null_zip', COUNT(*) FILTER (WHERE address.zipcode IS NULL OR TRIM(address.zipcode) = '')
  FROM customer_docs
UNION ALL SELECT 'customer', 'invalid_credit_score',
  COUNT(*) FILTER (WHERE UPPER(TRIM(profile.creditScore)) IN ('N/A', 'UNKNOWN', 'NULL')) FROM customer_docs
UNION ALL SELECT 'claims', 'orphaned_claims', COUNT(*) FROM silver_claims c
  WHERE NOT EXISTS (SELECT 1 FROM silver_policy p WHERE p.policy_id = c.policy_id)
UNION ALL SELECT 'claims', 'cancelled_policy_claims', COUNT(*) FROM silver_claims c
  JOIN silver_policy p ON p.policy_id = c.policy_id WHERE p.policy_status = 'Cancelled'
UNION ALL SELECT 'claims', 'null_reserve', COUNT(*) FILTER (WHERE UPPER(TRIM(reserve_amount)) IN ('N/A', 'UNKNOWN')) FROM claims
UNION ALL SELECT 'policy', 'invalid_underwriting_score',
  COUNT(*) FILTER (WHERE UPPER(TRIM(underwriting_score)) IN ('N/A', 'UNKNOWN')) FROM policies""")

DUPLICATE_CUSTOMER_DOCUMENTS_SQL = """
SELECT id AS customer_id, COUNT(*) AS doc_count, COUNT(DISTINCT d) AS version_count,
       MAX(TRY_CAST(meta.modifiedDate AS DATE)) AS latest_modified
FROM (SELECT id, meta, d FROM customer_docs d) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1"""

LOAD_RECONCILIATION_SQL = _with_silver(" UNION ALL ".join(
    f"""SELECT '{e}' AS entity, (SELECT COUNT(*) FROM {t}) AS bronze_rows,
       (SELECT COUNT(DISTINCT {k}) FROM {t} WHERE NOT {_blank(k)}) AS distinct_keys,
       (SELECT COUNT(*) FROM {s}) AS silver_rows"""
    for e, t, k, s in [
        ("coverage", "coverages", "coverage_id", "silver_coverage"),
        ("agent", "agents", "agent_id", "silver_agent"),
        ("customer", "customer_docs", "id", "silver_customer"),
        ("policy", "policies", "policy_id", "silver_policy"),
        ("claims", "claims", "claim_id", "silver_claims"),
    ]
))


def _late_sql(table: str, name: str, key: str) -> str:
    md = f"TRY_CAST(NULLIF(TRIM(modified_date), '') AS DATE)"
    day = "CAST(batch_ts AT TIME ZONE 'UTC' AS DATE)"
    return f"""
SELECT '{name}' AS table_name, r.{key} AS record_id, r.md AS modified_date, r.batch_ts, m.mark_date
FROM (SELECT {key}, {md} AS md, batch_ts, {day} AS day FROM {table}) r
JOIN (SELECT day, MAX(day_max) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_date
      FROM (SELECT {day} AS day, MAX({md}) AS day_max FROM {table} GROUP BY 1)) m USING (day)
WHERE r.md IS NOT NULL AND r.md <= m.mark_date"""


LATE_ARRIVING_CHANGES_SQL = _late_sql("policies", "policies", "policy_id") + " UNION ALL " + _late_sql("claims", "claims", "claim_id")


def _profile_sql(entity: str, source: str, key: str, columns: list[tuple[str, bool]]) -> str:
    metrics = [
        ("row_count", "COUNT(*)"),
        ("null_pk", f"COUNT(*) FILTER (WHERE {_blank(key)})"),
        ("duplicate_pk", f"COUNT(*) - COUNT(DISTINCT {key})"),
    ] + [(f"null_{c}", f"COUNT(*) FILTER (WHERE {_blank(c) if text else c + ' IS NULL'})") for c, text in columns]
    return " UNION ALL ".join(
        f"SELECT '{entity}' AS table_name, '{m}' AS metric, CAST({e} AS BIGINT) AS metric_value FROM {source}" for m, e in metrics
    )


def _reference_sql() -> dict[str, str]:
    from riskledger.schemas import (
        AGENT_SOURCE_COLUMNS,
        CLAIM_SOURCE_COLUMNS,
        COVERAGE_SOURCE,
        CUSTOMER_PATHS,
        POLICY_SOURCE_COLUMNS,
    )
    from pyspark.sql import types as T

    flat = ", ".join(f"{path} AS {name}" for path, name in CUSTOMER_PATHS)
    profile = " UNION ALL ".join([
        _profile_sql("coverage", "coverages", "coverage_id",
                     [(f.name, isinstance(f.dataType, T.StringType)) for f in COVERAGE_SOURCE.fields]),
        _profile_sql("agent", "agents", "agent_id", [(c, True) for c in AGENT_SOURCE_COLUMNS]),
        _profile_sql("customer", f"(SELECT {flat} FROM customer_docs)", "customer_id", [(n, True) for _, n in CUSTOMER_PATHS]),
        _profile_sql("policy", "policies", "policy_id", [(c, True) for c in POLICY_SOURCE_COLUMNS] + [("batch_ts", False)]),
        _profile_sql("claims", "claims", "claim_id", [(c, True) for c in CLAIM_SOURCE_COLUMNS] + [("batch_ts", False)]),
    ])
    checks = []
    for table, key, required, widths in [
        ("policies", "policy_id", ["policy_id", "policy_number", "customer_id"], POLICY_WIDTHS),
        ("claims", "claim_id", ["claim_id", "claim_number", "policy_id"], CLAIM_WIDTHS),
    ]:
        checks.append(f"SELECT '{table}' AS table_name, '{key}' AS column_name, 'primary_key' AS rule, "
                      f"COUNT(*) - COUNT(DISTINCT {key}) AS violations FROM {table}")
        checks += [f"SELECT '{table}', '{c}', 'not_null', COUNT(*) FILTER (WHERE {c} IS NULL) FROM {table}" for c in required]
        checks += [f"SELECT '{table}', '{c}', 'width', COUNT(*) FILTER (WHERE LENGTH({c}) > {w}) FROM {table}"
                   for c, w in widths.items()]
    constraints = f"SELECT * FROM ({' UNION ALL '.join(checks)}) WHERE violations > 0"
    dates = ["loss_date", "fnol_date", "reported_date", "close_date", "created_date", "modified_date"]
    bad = []
    for c in CLAIM_SOURCE_COLUMNS:
        if c in dates:
            bad.append(f"CASE WHEN NOT {_blank(c)} AND TRY_CAST(TRIM({c}) AS DATE) IS NULL THEN '{c}' END")
        elif c in ("reserve_amount", "settlement_amount"):
            bad.append(f"CASE WHEN {c} IS NOT NULL AND UPPER(TRIM({c})) NOT IN ('N/A', 'UNKNOWN', '') "
                       f"AND TRY_CAST(TRIM({c}) AS DECIMAL(15,2)) IS NULL THEN '{c}' END")
    quarantine = (f"SELECT claim_id, batch_ts, bad_columns FROM (SELECT claim_id, batch_ts, "
                  f"CONCAT_WS(',', {', '.join(bad)}) AS bad_columns FROM claims) WHERE bad_columns <> ''")
    return {"profile_bronze": profile, "check_source_constraints": constraints, "quarantine_bad_claim_rows": quarantine}


REFERENCE_SQL = _reference_sql()


def _layer_counts_sql() -> dict[str, str]:
    from riskledger.plans.reports import _with_silver

    silver_counts = " UNION ALL ".join(f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in SILVER_KEYS)
    gold_counts = """
SELECT 'dim_coverage' AS table_name, COUNT(*) AS row_count FROM silver_coverage
UNION ALL SELECT 'dim_agent', COUNT(*) FROM silver_agent WHERE agent_id IS NOT NULL
UNION ALL SELECT 'dim_customer', COUNT(*) FROM silver_customer WHERE customer_id IS NOT NULL
UNION ALL SELECT 'dim_policy', COUNT(*) FROM silver_policy
UNION ALL SELECT 'fact_claims', COUNT(*) FROM silver_claims"""
    bronze_of = {v: k for k, v in SILVER_OF_BRONZE.items()}
    gated_silver = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, CASE WHEN (SELECT check_status FROM bronze_gate WHERE table_name = '{bronze_of[t]}') = 'PASS' "
        f"THEN (SELECT COUNT(*) FROM {t}) ELSE 0 END AS row_count, '{k}' AS key_name" for t, k in SILVER_KEYS.items()
    )
    blank_keys = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, COUNT(*) FILTER (WHERE {_blank(k)}) AS blank_keys FROM {t}" for t, k in SILVER_KEYS.items()
    )
    gold_rows = {
        "dim_coverage": "SELECT COUNT(*) FROM silver_coverage",
        "dim_agent": "SELECT COUNT(*) FROM silver_agent WHERE agent_id IS NOT NULL",
        "dim_customer": "SELECT COUNT(*) FROM silver_customer WHERE customer_id IS NOT NULL",
        "dim_policy": "SELECT COUNT(*) FROM silver_policy",
        "fact_claims": "SELECT COUNT(*) FROM silver_claims",
    }
    # Facts take their policy's keys, so they need both silver tables.
    policies_pass = (
        "AND (SELECT p.row_count > 0 AND q.blank_keys = 0 FROM gated_silver p JOIN blank_keys q USING (table_name) "
        "WHERE p.table_name = 'silver_policy')"
    )
    gated_gold = " UNION ALL ".join(
        f"SELECT '{g}', CASE WHEN s.row_count > 0 AND b.blank_keys = 0 {policies_pass if g == 'fact_claims' else ''} THEN ({gold_rows[g]}) ELSE 0 END "
        f"FROM gated_silver s JOIN blank_keys b USING (table_name) WHERE s.table_name = '{t}'"
        for t, g in GOLD_OF_SILVER.items()
    )
    refresh = _with_silver(f""", bronze_gate AS ({VALIDATE_BRONZE_SQL}),
  gated_silver AS ({gated_silver}), blank_keys AS ({blank_keys})
SELECT table_name, row_count FROM gated_silver UNION ALL {gated_gold}""")
    return {
        "rebuild_silver_layer": _with_silver(silver_counts),
        "rebuild_gold_layer": _with_silver(gold_counts),
        "refresh_warehouse": refresh,
    }


REFERENCE_SQL.update(_layer_counts_sql())
