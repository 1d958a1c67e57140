"""Gold table jobs: the star schema over silver.

Coverage and agent are full reloads; customer is a Type 1 merge; policy and
claims keep Type 2 histories (see :func:`riskledger.operators.merge.scd2_merge`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.operators.merge import scd1_merge, scd2_merge
from riskledger.schemas import (
    CLAIM_TRACKED,
    DIM_AGENT,
    DIM_COVERAGE,
    DIM_CUSTOMER,
    DIM_POLICY,
    FACT_CLAIMS,
    POLICY_TRACKED,
)

SCD_META = ("scd_start_date", "scd_end_date", "is_current", "gold_load_date")


def _data_columns(schema) -> list[str]:
    return [c for c in schema.fieldNames() if c not in SCD_META]


def empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def dim_coverage(silver: DataFrame, run_date: dt.date) -> DataFrame:
    """Full reload: drops the external code and audit dates; ``is_active`` as 1/0."""
    cols = [c for c in DIM_COVERAGE.fieldNames() if c not in ("is_active", "gold_load_date")]
    return silver.select(
        *cols,
        F.col("is_active").cast("int").alias("is_active"),
        F.lit(run_date).alias("gold_load_date"),
    )


def dim_agent(silver: DataFrame, run_date: dt.date) -> DataFrame:
    """Full reload: drops licensed states, year-to-date figures and audit dates."""
    cols = [c for c in DIM_AGENT.fieldNames() if c != "gold_load_date"]
    return silver.where(F.col("agent_id").isNotNull()).select(*cols, F.lit(run_date).alias("gold_load_date"))


def dim_customer(target: DataFrame, silver: DataFrame, run_date: dt.date) -> DataFrame:
    """Type 1 merge: the newest row per customer wins, source winning ties."""
    return scd1_merge(target.select(*DIM_CUSTOMER.fieldNames()), silver, ["customer_id"], "modified_date", run_date)


def dim_policy(target: DataFrame, silver: DataFrame, run_date: dt.date, on_missing: str = "keep") -> DataFrame:
    """Type 2 merge versioning premium, status and limit changes."""
    source = silver.select(*_data_columns(DIM_POLICY))
    return scd2_merge(target.select(*DIM_POLICY.fieldNames()), source, ["policy_id"], POLICY_TRACKED, run_date, on_missing)


def enrich_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Adds customer, agent and coverage ids from each claim's policy; orphans keep NULLs.

    ``policies`` is one row per policy, so the left join never fans out; a
    policy with a large share of all claims is split by adaptive skew-join
    handling rather than landing in one task.
    """
    p = policies.select("policy_id", "customer_id", "agent_id", "coverage_id")
    return claims.join(p, "policy_id", "left")


def fact_claims(
    target: DataFrame, claims: DataFrame, policies: DataFrame, run_date: dt.date, on_missing: str = "keep"
) -> DataFrame:
    """Type 2 merge versioning status, reserve, settlement and fraud flag changes."""
    source = enrich_claims(claims, policies).select(*_data_columns(FACT_CLAIMS))
    return scd2_merge(target.select(*FACT_CLAIMS.fieldNames()), source, ["claim_id"], CLAIM_TRACKED, run_date, on_missing)


def current(versions: DataFrame) -> DataFrame:
    """The current version of every key."""
    return versions.where(F.col("is_current") == 1)
