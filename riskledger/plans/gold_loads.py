"""Gold histories outside the nightly run: restoring them after a reset, and the log of their incremental loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskledger.operators.dedup import gather
from riskledger.operators.history import as_of_join, daily_states, state_intervals, versions_from_states
from riskledger.plans.replay import DAY, DIM_POLICY_HISTORY_SQL, FACT_CLAIMS_HISTORY_SQL
from riskledger.plans.silver import (
    CLAIM_ORDER_SQL,
    CLAIMS_CLEANED_SQL,
    POLICIES_CLEANED_SQL,
    POLICY_ORDER_SQL,
    claim_order,
    policy_order,
    prepare_claims,
    prepare_policies,
)
from riskledger.runtime import NEVER_LOADED, utc_date
from riskledger.schemas import CLAIM_TRACKED, POLICY_TRACKED
from riskledger.sources.tables import stored

CHANGED_ON = "modified_date"
POLICY_IDS = ["customer_id", "agent_id", "coverage_id"]


def _changes(prepared: DataFrame, key: str, order) -> DataFrame:
    """The row that counts for each key and change date; rows without either drop out."""
    changed = prepared.where(F.col("_has_key") & F.col(CHANGED_ON).isNotNull())
    return daily_states(gather(changed, key), [key], CHANGED_ON, order)


def restored_policies(raw_policies: DataFrame, run_date: dt.date) -> DataFrame:
    """Policy versions from all landed rows, each starting when the change happened, not when it landed."""
    changes = _changes(prepare_policies(raw_policies, run_date), "policy_id", policy_order())
    return versions_from_states(changes, ["policy_id"], CHANGED_ON, POLICY_TRACKED).withColumn("gold_load_date", F.lit(run_date))


def restored_claims(raw_claims: DataFrame, raw_policies: DataFrame, run_date: dt.date) -> DataFrame:
    """Claim versions from all landed rows, with the ids their policy had when the version started.

    A version older than its policy's first known change takes that one's
    ids; claims whose policy never landed keep NULLs.
    """
    changes = _changes(prepare_claims(raw_claims, run_date), "claim_id", claim_order())
    versions = versions_from_states(changes, ["claim_id"], CHANGED_ON, CLAIM_TRACKED).withColumn("gold_load_date", F.lit(run_date))
    policies = state_intervals(_changes(prepare_policies(raw_policies, run_date), "policy_id", policy_order()), ["policy_id"], CHANGED_ON)
    first = F.min("valid_from").over(Window.partitionBy("policy_id")) == F.col("valid_from")
    policies = policies.withColumn("valid_from", F.when(first, F.lit(NEVER_LOADED)).otherwise(F.col("valid_from")))
    # Stored, so that the join can split a policy with a large share of all claims.
    policies = stored(policies.select("policy_id", "valid_from", "valid_to", *POLICY_IDS), "policy-changes")
    return as_of_join(versions, policies, "policy_id", "scd_start_date", POLICY_IDS)


def version_list(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """The versions of both gold tables in one layout: what they are about, how long they hold and their tracked values."""
    parts = []
    for table, versions, key, status in [("dim_policy", policies, "policy_id", "policy_status"), ("fact_claims", claims, "claim_id", "claim_status")]:
        values = [
            F.col(c) if c in versions.columns else F.lit(None).cast(kind).alias(c)
            for c, kind in [
                ("annual_premium", "decimal(15,2)"), ("coverage_limit", "decimal(15,2)"), ("reserve_amount", "decimal(15,2)"),
                ("settlement_amount", "decimal(15,2)"), ("fraud_flag", "string"),
            ]
        ]
        parts.append(versions.select(
            F.lit(table).alias("table_name"), F.col(key).alias("record_id"), "scd_start_date", "scd_end_date", "is_current",
            F.col(status).alias("status"), *values,
        ))
    return parts[0].unionByName(parts[1])


def landing_days(*landed: DataFrame) -> DataFrame:
    """The distinct landing days (UTC) of several raw tables: as many rows as the calendar has."""
    days = landed[0].select(utc_date("batch_ts").alias(DAY)).distinct()
    for df in landed[1:]:
        days = days.union(df.select(utc_date("batch_ts").alias(DAY)).distinct())
    return days.where(F.col(DAY).isNotNull()).distinct()


def merge_log(days: DataFrame, loaded: DataFrame, versions: DataFrame, key: str, table: str) -> DataFrame:
    """What each landing day's merge into a gold table did, and the mark it left.

    ``loaded`` are the cleaned rows that the daily silver loads take in, and
    ``versions`` the gold table after the last day.  A day's merge reads the
    keys that silver loaded on that day: the mark has passed all others.  A
    key's first version makes it new, and every later one changed.
    """
    merged = loaded.groupBy(DAY).agg(F.count_distinct(key).alias("source_rows"))
    opened = versions.groupBy(F.col("scd_start_date").alias(DAY)).agg(F.count(F.lit(1)).alias("_opened"))
    new = versions.groupBy(key).agg(F.min("scd_start_date").alias(DAY)).groupBy(DAY).agg(F.count(F.lit(1)).alias("new_records"))
    # From here on there is one row per landing day.
    log = days.join(merged, DAY, "left").join(opened, DAY, "left").join(new, DAY, "left").na.fill(0)
    up_to = Window.orderBy(DAY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mark = F.max(F.when(F.col("source_rows") > 0, F.col(DAY))).over(up_to)
    return log.select(
        F.col(DAY).alias("landing_day"), F.lit(table).alias("table_name"), "source_rows", "new_records",
        (F.col("_opened") - F.col("new_records")).alias("changed_records"),
        (F.col("source_rows") - F.col("_opened")).alias("unchanged_records"),
        F.coalesce(mark, F.lit(NEVER_LOADED)).alias("gold_mark"),
    )


# --- reference SQL ---------------------------------------------------------------------------------


def _restored_sql(table: str, cleaned: str, key: str, order: str, compared: str, values: str) -> str:
    return f"""
SELECT '{table}' AS table_name, {key} AS record_id, modified_date AS scd_start_date,
       COALESCE(LEAD(modified_date) OVER w, DATE '9999-12-31') AS scd_end_date,
       CASE WHEN LEAD(modified_date) OVER w IS NULL THEN 1 ELSE 0 END AS is_current, {values}
FROM (
  SELECT *, ROW({compared}) IS DISTINCT FROM LAG(ROW({compared})) OVER (PARTITION BY {key} ORDER BY modified_date) AS _opens
  FROM (
    SELECT * FROM ({cleaned}) WHERE _has_key AND modified_date IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY {key}, modified_date ORDER BY {order}) = 1
  )
) WHERE _opens
WINDOW w AS (PARTITION BY {key} ORDER BY modified_date)"""


_NO_AMOUNT = "CAST(NULL AS DECIMAL(15,2))"
RESTORE_GOLD_HISTORY_SQL = _restored_sql(
    "dim_policy", POLICIES_CLEANED_SQL, "policy_id", POLICY_ORDER_SQL, "annual_premium, policy_status, coverage_limit",
    f"policy_status AS status, annual_premium, coverage_limit, {_NO_AMOUNT} AS reserve_amount, {_NO_AMOUNT} AS settlement_amount, NULL AS fraud_flag",
) + "\nUNION ALL" + _restored_sql(
    "fact_claims", CLAIMS_CLEANED_SQL, "claim_id", CLAIM_ORDER_SQL,
    "claim_status, COALESCE(reserve_amount, 0), COALESCE(settlement_amount, 0), COALESCE(fraud_flag, 'N')",
    f"claim_status AS status, {_NO_AMOUNT}, {_NO_AMOUNT}, reserve_amount, settlement_amount, fraud_flag",
)


def _merge_log_sql(table: str, cleaned: str, key: str, versions: str) -> str:
    return f"""
SELECT d._day AS landing_day, '{table}' AS table_name, COALESCE(source_rows, 0) AS source_rows, COALESCE(new_records, 0) AS new_records,
       COALESCE(opened, 0) - COALESCE(new_records, 0) AS changed_records, COALESCE(source_rows, 0) - COALESCE(opened, 0) AS unchanged_records,
       COALESCE(MAX(s._day) OVER (ORDER BY d._day), DATE '1900-01-01') AS gold_mark
FROM (
  SELECT CAST(batch_ts AT TIME ZONE 'UTC' AS DATE) AS _day FROM policies WHERE batch_ts IS NOT NULL
  UNION SELECT CAST(batch_ts AT TIME ZONE 'UTC' AS DATE) FROM claims WHERE batch_ts IS NOT NULL
) d
LEFT JOIN (
  SELECT _day, COUNT(DISTINCT {key}) AS source_rows FROM ({cleaned}) JOIN (
    SELECT _day, COALESCE(MAX(MAX(modified_date)) OVER (ORDER BY _day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), DATE '1900-01-01') AS mark
    FROM ({cleaned}) GROUP BY _day
  ) USING (_day) WHERE _has_key AND modified_date > GREATEST(mark, DATE '1900-01-01') GROUP BY _day
) s ON s._day = d._day
LEFT JOIN (
  SELECT scd_start_date, COUNT(*) AS opened, COUNT(*) FILTER (WHERE nth = 1) AS new_records
  FROM (SELECT scd_start_date, ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY scd_start_date) AS nth FROM ({versions})) GROUP BY 1
) v ON v.scd_start_date = d._day"""


REPLAY_GOLD_LOADS_SQL = (
    _merge_log_sql("dim_policy", POLICIES_CLEANED_SQL, "policy_id", DIM_POLICY_HISTORY_SQL)
    + "\nUNION ALL"
    + _merge_log_sql("fact_claims", CLAIMS_CLEANED_SQL, "claim_id", FACT_CLAIMS_HISTORY_SQL)
)
