"""What strict load marks leave behind: repairs of the daily tables, and the customer load log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskledger.operators.dedup import gather, latest_per_key
from riskledger.operators.history import load_marks_by_day
from riskledger.plans.replay import DAY
from riskledger.plans.silver import customer_order, prepare_customers
from riskledger.runtime import NEVER_LOADED, utc_date
from riskledger.schemas import SILVER_CUSTOMER

_STAMP = "silver_load_date"


def compare_with_right(daily: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """The rows of a stored right table, each with what a stored daily table holds instead.

    The result is laid out as that of :func:`compare_loads`, which needs the
    landed rows but no join.  Every key of a daily load is in ``right``,
    which takes in all rows that any daily load takes in.
    """
    columns = [c for c in right.columns if c not in (key, _STAMP)]
    held = daily.select(F.col(key).alias("_key"), F.struct(*columns).alias("_stored"), F.col(_STAMP).alias("_stored_on"))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_stored.{c}")), F.lit(c)) for c in columns]
    joined = right.join(held, F.col(key) == F.col("_key"), "left")
    return joined.withColumn("_changed", F.when(F.col("_key").isNotNull(), F.concat_ws(",", *differs))).drop("_key")


def compare_loads(landed: DataFrame, key: str, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """The right row of each key, with what the daily loads stored instead.

    ``landed`` are all cleaned rows, flagged by
    :func:`riskledger.plans.replay.flagged_rows`.  The right row is the
    newest of a key, the stored one the newest that the daily loads took in,
    so one pass finds both.  Adds ``_stored_on`` (the day it was stored, NULL
    if the key is absent), ``_changed`` (differing ``columns`` joined by
    ``,``; NULL if the key is absent, empty if nothing differs) and
    ``_stored`` (the stored values, only where they differ).
    """
    usable = landed.where(F.col("_has_key") & (F.col("modified_date") > F.lit(NEVER_LOADED)))
    # At most two rows per key from here on.
    newest = latest_per_key(gather(usable, key), [key, "_loads"], order)
    by_age = Window.partitionBy(key).orderBy(*order)
    taken = F.when(F.col("_loads"), F.struct(*columns, F.col(DAY).alias(_STAMP)))
    right = (
        newest.withColumn("_stored", F.coalesce(taken, F.lead(taken).over(by_age)))
        .withColumn("_rank", F.row_number().over(by_age))
        .where("_rank = 1")
    )
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_stored.{c}")), F.lit(c)) for c in columns]
    changed = F.when(F.col("_stored").isNotNull(), F.concat_ws(",", *differs))
    return right.select(*columns, F.col(f"_stored.{_STAMP}").alias("_stored_on"), changed.alias("_changed"), "_stored").withColumn(
        "_stored", F.when(F.col("_changed") != "", F.col("_stored"))
    )


def outdated_rows(compared: DataFrame, key: str, table: str) -> DataFrame:
    """One row per key that the daily table lacks or holds with other values."""
    return compared.where("_changed is null or _changed != ''").select(
        F.lit(table).alias("table_name"),
        F.col(key).alias("record_id"),
        F.col("_stored.modified_date").alias("stored_modified_date"),
        F.col("modified_date").alias("repaired_modified_date"),
        F.col("_changed").alias("changed_columns"),
    )


def daily_table(compared: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The table as the daily loads left it."""
    values = [F.when(F.col("_stored").isNotNull(), F.col(f"_stored.{c}")).otherwise(F.col(c)).alias(c) for c in columns]
    return compared.where("_stored_on is not null").select(*values, F.col("_stored_on").alias(_STAMP))


def repaired_table(compared: DataFrame, run_date: dt.date) -> DataFrame:
    """The daily table with outdated rows replaced and stamped ``run_date``; others keep their stamp."""
    stamp = F.when(F.col("_changed") == "", F.col("_stored_on")).otherwise(F.lit(run_date))
    return compared.withColumn(_STAMP, stamp).drop("_stored_on", "_stored", "_changed")


def _landed_customers(batches: DataFrame) -> DataFrame:
    """Cleaned documents with their landing day and the mark in force on it."""
    cleaned = prepare_customers(batches, NEVER_LOADED, keep=["batch_ts"]).withColumn("_day", utc_date("batch_ts"))
    marks = load_marks_by_day(cleaned, "_day", "modified_date")
    # One row per landing day: bounded by the calendar.
    marked = cleaned.join(F.broadcast(marks), "_day")
    return marked.withColumn("_loads", F.coalesce(F.col("_has_key") & (F.col("modified_date") > F.col("mark_date")), F.lit(False)))


def replayed_customers(batches: DataFrame) -> DataFrame:
    """Silver customers after one strict-mark load per landing day.

    Each load stamps every stored row, so all rows carry the last landing day.
    """
    latest = latest_per_key(_landed_customers(batches).where("_loads"), ["customer_id"], customer_order())
    last_day = batches.agg(F.max(utc_date("batch_ts"))).first()[0]
    return latest.withColumn(_STAMP, F.lit(last_day).cast("date")).select(*SILVER_CUSTOMER.fieldNames())


def customer_load_log(batches: DataFrame) -> DataFrame:
    """What each landing day's load landed, skipped, added and updated, and the mark it left.

    A loaded row is newer than anything landed before its day, so it always
    replaces the stored one: an id is new on its first loading day and
    updated on every later one.
    """
    landed = _landed_customers(batches)
    per_day = landed.groupBy("_day").agg(
        F.count(F.lit(1)).alias("landed_docs"),
        F.count_if(~F.col("_loads")).alias("skipped_docs"),
        F.max("modified_date").alias("_newest"),
    )
    first = F.min("_day").over(Window.partitionBy("customer_id"))
    stored = landed.where("_loads").select("customer_id", "_day").distinct().withColumn("_new", F.col("_day") == first)
    changes = stored.groupBy("_day").agg(F.count_if("_new").alias("_added"), F.count_if(~F.col("_new")).alias("_updated"))
    up_to = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.join(changes, "_day", "left").select(
        F.col("_day").alias("landing_day"),
        "landed_docs",
        "skipped_docs",
        F.coalesce("_added", F.lit(0)).cast("long").alias("new_customers"),
        F.coalesce("_updated", F.lit(0)).cast("long").alias("updated_customers"),
        F.greatest(F.max("_newest").over(up_to), F.lit(NEVER_LOADED)).alias("load_mark"),
    )
