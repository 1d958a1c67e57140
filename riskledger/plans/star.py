"""The star schema linked by surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskledger.sources.tables import stored

#: Keys are numbered in so many stretches at a time, each in its own window.
STRETCHES = 1 << 14
NO_MATCH = -1


def with_surrogate_key(dimension: DataFrame, natural: Sequence[str], name: str) -> DataFrame:
    """Adds ``name``: a number from 1, unique in the dimension and the same on every run.

    Rows are numbered in the order of a hash of their natural key.  Each
    stretch of hashes is numbered on its own and starts where the rows of the
    stretches before it end, so no task sees the whole dimension.
    """
    rest = [c for c in dimension.columns if c not in natural]
    hashed = dimension.withColumn("_stretch", F.pmod(F.xxhash64(*natural), F.lit(STRETCHES)))
    before = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sizes = hashed.groupBy("_stretch").agg(F.count(F.lit(1)).alias("_rows"))
    starts = sizes.select("_stretch", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_stretch").orderBy(*natural, *rest)
    # One row per stretch: at most STRETCHES.
    numbered = hashed.withColumn("_place", F.row_number().over(inside)).join(F.broadcast(starts), "_stretch")
    return numbered.select((F.col("_start") + F.col("_place")).alias(name), *dimension.columns)


def link_fact(fact: DataFrame, policies: DataFrame, customers: DataFrame, agents: DataFrame, coverages: DataFrame) -> DataFrame:
    """Every claim version with the keys of its dimension rows, -1 where nothing matches.

    The policy key is that of the version valid on the day the claim version
    opened.  Both sides of each join come from stored tables, so that it can
    split a key that many claims share.
    """
    versions = policies.select(
        F.col("policy_id").alias("_policy"), F.col("scd_start_date").alias("policy_version_start"),
        F.col("scd_end_date").alias("_to"), "policy_key",
    )
    valid = (
        (F.col("policy_id") == F.col("_policy"))
        & (F.col("scd_start_date") >= F.col("policy_version_start"))
        & (F.col("scd_start_date") < F.col("_to"))
    )
    natural = ["policy_id", "customer_id", "agent_id", "coverage_id"]
    linked = fact.select("claim_id", "scd_start_date", *natural).join(versions, valid, "left")
    for dimension, natural_key, key in [
        (customers, "customer_id", "customer_key"), (agents, "agent_id", "agent_key"), (coverages, "coverage_id", "coverage_key"),
    ]:
        # A repeated dimension row must not repeat the claim: its first key counts.
        one_each = stored(dimension.groupBy(natural_key).agg(F.min(key).alias(key)), f"keys-{natural_key}")
        linked = linked.join(one_each, natural_key, "left")
    keys = [F.coalesce(F.col(k), F.lit(NO_MATCH)).cast("long").alias(k) for k in ("policy_key", "customer_key", "agent_key", "coverage_key")]
    return linked.select("claim_id", "scd_start_date", *natural, "policy_version_start", *keys)
