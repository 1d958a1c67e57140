"""What late or held-back data leads to: loads after failed gates, and facts that wait for their policy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskledger.functions.cleanse import is_blank
from riskledger.runtime import NEVER_LOADED, utc_date
from riskledger.sources.tables import stored

POLICY_IDS = ["customer_id", "agent_id", "coverage_id"]


# --- monthly loads with gates --------------------------------------------------------------


def monthly_run(landed_at: str, first_run: dt.date) -> Column:
    """The first monthly run after a row landed: the first of the next month, but not before ``first_run``."""
    return F.greatest(F.add_months(F.trunc(utc_date(landed_at), "MM"), 1), F.lit(first_run))


def run_results(landed: DataFrame, key: str, required: list[str], first_run: dt.date, last_run: dt.date) -> DataFrame:
    """Per monthly run: (run_date, landed_rows, null_pk, check_status, waiting_rows, taken_on).

    A run lands what no earlier one did and checks just these rows: there
    must be some, and none may lack its key or a ``required`` column.
    ``taken_on`` is the run that takes them in: the first one from then on
    that passes, NULL if none does.  ``waiting_rows`` are those landed and
    not taken in after the run.  The windows see one row per month.
    """
    missing = [F.count_if(is_blank(c)) for c in (key, *required)]
    per_run = landed.groupBy("run_date").agg(F.count(F.lit(1)).alias("n"), missing[0].alias("null_pk"), sum(missing).alias("bad"))
    month = F.explode(F.sequence(F.lit(first_run), F.lit(last_run), F.expr("interval 1 month"))).alias("run_date")
    runs = landed.sparkSession.range(1).select(month).join(per_run, "run_date", "left").fillna(0)
    passed = (F.col("n") > 0) & (F.col("bad") == 0)
    before = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.orderBy("run_date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    runs = runs.withColumn("check_status", F.when(passed, "PASS").otherwise("FAIL")).withColumn("all_landed", F.sum("n").over(before))
    taken = F.max(F.when(F.col("check_status") == "PASS", F.col("all_landed"))).over(before)
    return runs.select(
        "run_date", F.col("n").alias("landed_rows"), "null_pk", "check_status",
        (F.col("all_landed") - F.coalesce(taken, F.lit(0))).alias("waiting_rows"),
        F.min(F.when(F.col("check_status") == "PASS", F.col("run_date"))).over(later).alias("taken_on"),
    )


def taken_rows(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """Landed rows that some run takes in, with that run as ``taken_on``."""
    # One row per month: bounded by the calendar.
    return landed.join(F.broadcast(runs.select("run_date", "taken_on").where("taken_on is not null")), "run_date")


def rows_after_runs(taken: DataFrame, runs: DataFrame, key: Column, changed: Column) -> DataFrame:
    """(run_date, silver_rows): how many keys the silver table holds after each run.

    A key is in the table from the first run on that takes in one of its
    rows with a change date; it never leaves.
    """
    usable = taken.where(~is_blank(key) & (changed > F.lit(NEVER_LOADED)))
    first = usable.groupBy(key.alias("key")).agg(F.min("taken_on").alias("run_date"))
    added = first.groupBy("run_date").agg(F.count(F.lit(1)).alias("added"))
    up_to = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return runs.select("run_date").join(added, "run_date", "left").select(
        "run_date", F.coalesce(F.sum("added").over(up_to), F.lit(0)).alias("silver_rows")
    )


# --- facts that wait for their policy --------------------------------------------------------


def attach_policies(facts: DataFrame, policy_states: DataFrame, day: str) -> DataFrame:
    """Claim versions with the ids of policies that arrived after them, and when those were attached.

    ``policy_states`` has each policy's silver row after every landing day
    on which it changed.  Adds ``_waited`` (the policy was not there when
    the version opened) and ``attached_on``, the first landing day with the
    policy, whose ids of that day the version takes.  NULL if it never came.
    """
    first = policy_states.groupBy(F.col("policy_id").alias("_policy")).agg(
        F.min(day).alias("_arrived"), F.min_by(F.struct(*POLICY_IDS), day).alias("_ids")
    )
    # Stored, so that the join can split a policy with a large share of all claims.
    joined = facts.join(stored(first, "policy-arrivals"), F.col("policy_id") == F.col("_policy"), "left")
    waited = F.col("_arrived").isNull() | (F.col("_arrived") > F.col("scd_start_date"))
    filled = {c: F.when(F.col("_waited"), F.col(f"_ids.{c}")).otherwise(F.col(c)) for c in POLICY_IDS}
    return (
        joined.withColumn("_waited", waited)
        .withColumn("attached_on", F.when(F.col("_waited"), F.col("_arrived")))
        .withColumns(filled)
        .select(*facts.columns, "_waited", "attached_on")
    )
