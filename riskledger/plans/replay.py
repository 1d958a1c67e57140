"""Backfill of the daily incremental loads over every landing day.

The production schedule loads each landing day with a strict load mark,
upserts silver and merges gold (Type 2) after every day.  Replaying years of
history that way means thousands of sequential jobs that each rewrite the
tables.  These functions compute the same final tables in one pass, using
the closed form described in :mod:`riskledger.operators.history`:

* ``silver_*_daily``: the rows the strict mark lets through, newest per key,
  stamped with their landing day.
* ``dim_policy_history`` / ``fact_claims_history``: one version per day on
  which a key's silver state changed a tracked column.  Claims take their
  policy's customer, agent and coverage from the policy's silver state on
  the day the claim version opened (an as-of interval join).

:class:`riskledger.plans.warehouse.DailyLoad` runs the same logic one day at
a time; tests check that both agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.operators.dedup import gather, latest_per_key
from riskledger.operators.history import (
    as_of_join,
    daily_states,
    load_marks_by_day,
    loaded_rows,
    state_intervals,
    versions_from_states,
)
from riskledger.plans.silver import claim_order, policy_order, prepare_claims, prepare_policies
from riskledger.runtime import utc_date
from riskledger.sources.tables import stored
from riskledger.schemas import (
    CLAIM_TRACKED,
    DIM_POLICY,
    FACT_CLAIMS,
    POLICY_TRACKED,
    SILVER_CLAIMS,
    SILVER_POLICY,
)

DAY = "_day"
# Placeholder load date while cleaning; every replayed row is restamped with its landing day.
_ANY_DAY = dt.date(1900, 1, 1)


def _loaded(prepared: DataFrame) -> DataFrame:
    # Marks come from every landed row; rows with a blank key are dropped after.
    rows = prepared.withColumn(DAY, utc_date("_batch_ts"))
    return loaded_rows(rows, DAY, "modified_date").where("_has_key")


def flagged_rows(prepared: DataFrame) -> DataFrame:
    """Every cleaned row with its landing day, and as ``_loads`` whether the daily strict-mark load takes it in."""
    rows = prepared.withColumn(DAY, utc_date("_batch_ts"))
    marks = load_marks_by_day(rows, DAY, "modified_date")
    # One row per landing day: bounded by the calendar.
    marked = rows.join(F.broadcast(marks), DAY, "left")
    loads = F.col("_has_key") & (F.col("modified_date") > F.col("mark_date"))
    return marked.withColumn("_loads", F.coalesce(loads, F.lit(False))).drop("mark_date")


def loaded_claims(raw_claims: DataFrame) -> DataFrame:
    """Cleaned claim rows that the daily strict-mark load takes in, with their landing day."""
    return _loaded(prepare_claims(raw_claims, _ANY_DAY))


def loaded_policies(raw_policies: DataFrame) -> DataFrame:
    """Cleaned policy rows that the daily strict-mark load takes in, with their landing day."""
    return _loaded(prepare_policies(raw_policies, _ANY_DAY))


def _silver_daily(loaded: DataFrame, key: str, order, schema) -> DataFrame:
    latest = latest_per_key(gather(loaded, key), [key], order)
    return latest.withColumn("silver_load_date", F.col(DAY)).select(*schema.fieldNames())


def silver_claims_daily(raw_claims: DataFrame) -> DataFrame:
    """Silver claims after loading every landing day in order with the strict mark."""
    return _silver_daily(loaded_claims(raw_claims), "claim_id", claim_order(), SILVER_CLAIMS)


def silver_policy_daily(raw_policies: DataFrame) -> DataFrame:
    """Silver policies after loading every landing day in order with the strict mark."""
    return _silver_daily(loaded_policies(raw_policies), "policy_id", policy_order(), SILVER_POLICY)


def policy_states(raw_policies: DataFrame) -> DataFrame:
    """Each policy's silver row after every landing day on which it changed."""
    return daily_states(gather(loaded_policies(raw_policies), "policy_id"), ["policy_id"], DAY, policy_order())


def claim_states(raw_claims: DataFrame) -> DataFrame:
    """Each claim's silver row after every landing day on which it changed."""
    return daily_states(gather(loaded_claims(raw_claims), "claim_id"), ["claim_id"], DAY, claim_order())


def dim_policy_history(raw_policies: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """The policy dimension's full Type 2 history after replaying every day."""
    states = states if states is not None else policy_states(raw_policies)
    versions = versions_from_states(states, ["policy_id"], DAY, POLICY_TRACKED)
    return versions.withColumn("gold_load_date", F.col(DAY)).select(*DIM_POLICY.fieldNames())


def claim_versions(raw_claims: DataFrame) -> DataFrame:
    """The claims fact's Type 2 history without the keys taken from policies."""
    versions = versions_from_states(claim_states(raw_claims), ["claim_id"], DAY, CLAIM_TRACKED)
    return versions.withColumn("gold_load_date", F.col(DAY))


def fact_claims_history(raw_claims: DataFrame, raw_policies: DataFrame, policy_states_: DataFrame | None = None) -> DataFrame:
    """The claims fact's full Type 2 history after replaying every day.

    A claim version takes ``customer_id``, ``agent_id`` and ``coverage_id``
    from its policy's silver state on the version's opening day; claims
    whose policy is not loaded yet (or never) keep NULLs.  Pass the policy
    states when they are already computed for the policy history.
    """
    states = policy_states_ if policy_states_ is not None else policy_states(raw_policies)
    keys = ["customer_id", "agent_id", "coverage_id"]
    intervals = state_intervals(states, ["policy_id"], DAY).select("policy_id", "valid_from", "valid_to", *keys)
    # Stored, so that the join can split a policy with a large share of all claims.
    enriched = as_of_join(claim_versions(raw_claims), stored(intervals, "policy-intervals"), "policy_id", DAY, keys)
    return enriched.select(*FACT_CLAIMS.fieldNames())


# --- reference SQL (DuckDB) for the replayed tables ----------------------------------


def _loaded_sql(cleaned: str) -> str:
    return f"""
SELECT c.* FROM ({cleaned}) c JOIN (
  SELECT _day, COALESCE(MAX(day_max) OVER (ORDER BY _day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                        DATE '1900-01-01') AS mark_date
  FROM (SELECT _day, MAX(modified_date) AS day_max FROM ({cleaned}) GROUP BY _day)
) m USING (_day)
WHERE c._has_key AND c.modified_date > GREATEST(m.mark_date, DATE '1900-01-01')"""


def _states_sql(cleaned: str, key: str, order: str) -> str:
    return f"""
SELECT * EXCLUDE (_rank) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY {key}, _day ORDER BY {order}) AS _rank FROM ({_loaded_sql(cleaned)})
) WHERE _rank = 1"""


def _versions_sql(states: str, key: str, changed: str) -> str:
    return f"""
SELECT *, _day AS scd_start_date,
       COALESCE(LEAD(_day) OVER (PARTITION BY {key} ORDER BY _day), DATE '9999-12-31') AS scd_end_date,
       CASE WHEN LEAD(_day) OVER (PARTITION BY {key} ORDER BY _day) IS NULL THEN 1 ELSE 0 END AS is_current,
       _day AS gold_load_date
FROM (
  SELECT *, ROW_NUMBER() OVER w = 1 OR {changed} AS _opens FROM ({states}) s
  WINDOW w AS (PARTITION BY {key} ORDER BY _day)
) WHERE _opens"""


def _lagged(c: str, key: str, default: str | None = None) -> str:
    prev = f"LAG({c}) OVER (PARTITION BY {key} ORDER BY _day)"
    if default is None:
        return f"({c} IS DISTINCT FROM {prev})"
    return f"(COALESCE({c}, {default}) IS DISTINCT FROM COALESCE({prev}, {default}))"


def _silver_daily_sql(cleaned: str, key: str, columns: str, order: str) -> str:
    return f"""
SELECT {columns}, _day AS silver_load_date FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY {order}) AS _rank FROM ({_loaded_sql(cleaned)})
) WHERE _rank = 1"""


def _reference_sql():
    from riskledger.plans import silver as S

    policy_states = _states_sql(S.POLICIES_CLEANED_SQL, "policy_id", S.POLICY_ORDER_SQL)
    claim_states = _states_sql(S.CLAIMS_CLEANED_SQL, "claim_id", S.CLAIM_ORDER_SQL)
    policy_changed = " OR ".join(_lagged(c, "policy_id") for c in ["annual_premium", "policy_status", "coverage_limit"])
    claim_changed = " OR ".join([
        _lagged("claim_status", "claim_id"), _lagged("reserve_amount", "claim_id", "0"),
        _lagged("settlement_amount", "claim_id", "0"), _lagged("fraud_flag", "claim_id", "'N'"),
    ])
    dim_policy = f"SELECT {', '.join(DIM_POLICY.fieldNames())} FROM ({_versions_sql(policy_states, 'policy_id', policy_changed)})"
    intervals = f"""
SELECT policy_id AS _p_id, customer_id AS _p_customer, agent_id AS _p_agent, coverage_id AS _p_coverage, _day AS valid_from,
       COALESCE(LEAD(_day) OVER (PARTITION BY policy_id ORDER BY _day), DATE '9999-12-31') AS valid_to
FROM ({policy_states})"""
    fact_cols = ", ".join(
        {"customer_id": "_p_customer AS customer_id", "agent_id": "_p_agent AS agent_id",
         "coverage_id": "_p_coverage AS coverage_id"}.get(c, f"v.{c}") for c in FACT_CLAIMS.fieldNames()
    )
    fact = f"""
SELECT {fact_cols} FROM ({_versions_sql(claim_states, 'claim_id', claim_changed)}) v
LEFT JOIN ({intervals}) i ON i._p_id = v.policy_id AND v._day >= i.valid_from AND v._day < i.valid_to"""
    return {
        "silver_claims_daily": _silver_daily_sql(S.CLAIMS_CLEANED_SQL, "claim_id", S.CLAIM_COLUMNS_SQL, S.CLAIM_ORDER_SQL),
        "silver_policy_daily": _silver_daily_sql(S.POLICIES_CLEANED_SQL, "policy_id", S.POLICY_COLUMNS_SQL, S.POLICY_ORDER_SQL),
        "dim_policy": dim_policy,
        "fact_claims": fact,
    }


_SQL = _reference_sql()
SILVER_CLAIMS_DAILY_SQL = _SQL["silver_claims_daily"]
SILVER_POLICY_DAILY_SQL = _SQL["silver_policy_daily"]
DIM_POLICY_HISTORY_SQL = _SQL["dim_policy"]
FACT_CLAIMS_HISTORY_SQL = _SQL["fact_claims"]
