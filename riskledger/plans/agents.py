"""Agents over time, from the full copies of the agent source that are kept per run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskledger.functions.cleanse import null_safe_differs
from riskledger.operators.dedup import latest_per_key
from riskledger.plans.silver import agent_order, prepare_agents
from riskledger.runtime import OPEN_END, utc_date

AGENT_STATE = ["agency_name", "line_of_business", "is_active", "termination_date"]
# Placeholder load date while cleaning; no report shows it.
_ANY_DAY = dt.date(1900, 1, 1)


def _one_per_agent(snapshots: DataFrame, at: str) -> DataFrame:
    """Cleaned agents, the newest row per agent and snapshot ``at``."""
    cleaned = prepare_agents(snapshots, _ANY_DAY, keep=[at]).where("_has_key")
    return latest_per_key(cleaned, ["agent_id", at], agent_order())


def agent_history(snapshots: DataFrame) -> DataFrame:
    """One row per agent and run of successive snapshots that hold it in one state.

    The last snapshot of a UTC day counts.  An agent missing from a snapshot
    has no version from that day on; when it returns, a new one opens.
    """
    times = snapshots.groupBy(utc_date("batch_ts").alias("_day")).agg(F.max("batch_ts").alias("batch_ts"))
    # One row per day with a snapshot: bounded by the calendar.
    in_order = Window.orderBy("_day")
    calendar = times.where(F.col("_day").isNotNull()).select(
        "batch_ts",
        F.struct(
            F.row_number().over(in_order).alias("number"),
            F.col("_day").alias("day"),
            F.coalesce(F.lead("_day").over(in_order), F.lit(OPEN_END)).alias("next_day"),
        ).alias("_snapshot"),
    )
    agents = _one_per_agent(snapshots.join(F.broadcast(calendar), "batch_ts"), "_snapshot")
    by_time = Window.partitionBy("agent_id").orderBy("_snapshot.number")
    opens = ~F.col("_snapshot.number").eqNullSafe(F.lag("_snapshot.number").over(by_time) + 1)
    for c in AGENT_STATE:
        opens = opens | null_safe_differs(F.lag(c).over(by_time), F.col(c))
    runs = agents.withColumn("_opens", opens.cast("int")).withColumn("_run", F.sum("_opens").over(by_time))
    versions = runs.groupBy("agent_id", "_run", *AGENT_STATE).agg(
        F.min("_snapshot.day").alias("valid_from"), F.max("_snapshot.next_day").alias("valid_to")
    )
    return versions.select(
        "agent_id", *AGENT_STATE, "valid_from", "valid_to",
        F.when(F.col("valid_to") == F.lit(OPEN_END), 1).otherwise(0).alias("is_current"),
    )


def agent_retention(snapshots: DataFrame, first_year: int = 2019, last_year: int = 2024) -> DataFrame:
    """Active agents at each year end, and how many stayed, joined and left since the one before.

    A year end is read from the latest snapshot up to December 31 (UTC); one
    without any snapshot has no active agents.
    """
    spark = snapshots.sparkSession
    years = range(first_year - 1, last_year + 1)
    latest = [
        F.struct(
            F.lit(y).alias("year"),
            F.max(F.when(utc_date("batch_ts") <= F.lit(dt.date(y, 12, 31)), F.col("batch_ts"))).alias("batch_ts"),
        )
        for y in years
    ]
    # One row per year end.
    chosen = snapshots.agg(F.array(*latest).alias("s")).select(F.explode("s").alias("s")).select("s.*")
    agents = _one_per_agent(snapshots.join(F.broadcast(chosen), "batch_ts"), "year").where("is_active = 1")
    # Every active year counts for itself and as the year before the next one.
    seen = agents.select(
        "agent_id",
        F.explode(F.array(
            F.struct(F.col("year"), F.lit(1).alias("now"), F.lit(0).alias("before")),
            F.struct((F.col("year") + 1).alias("year"), F.lit(0).alias("now"), F.lit(1).alias("before")),
        )).alias("s"),
    ).select("agent_id", "s.*")
    per_agent = seen.groupBy("agent_id", "year").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    counts = per_agent.groupBy("year").agg(
        F.sum("now").alias("active"), F.sum("before").alias("earlier"), F.sum(F.col("now") * F.col("before")).alias("stayed")
    )
    series = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    active, earlier, stayed = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("active", "earlier", "stayed"))
    return series.join(counts, "year", "left").select(
        F.make_date("year", F.lit(12), F.lit(31)).alias("year_end"),
        active.alias("active_agents"),
        stayed.alias("retained_agents"),
        (active - stayed).alias("joined_agents"),
        (earlier - stayed).alias("left_agents"),
        F.when(earlier > 0, stayed / earlier).alias("retention_rate"),
    )
