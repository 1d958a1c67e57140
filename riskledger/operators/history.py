"""Version histories: strict load marks, daily replay and as-of lookups.

A daily incremental load that uses a strict ``>`` mark and a Type 2 merge
after each landing day can be replayed over years of landing days without
running one job per day.  Its outcome has a closed form:

* The mark in force on day ``d`` is the greatest change date landed on any
  earlier day, so a row is loaded iff its change date is later than that
  (:func:`with_load_marks`).
* Every loaded row of day ``d`` is newer than anything stored, so a key's
  stored row after day ``d`` is its best loaded row of the latest day it
  had one (:func:`daily_states`).
* A Type 2 merge after each day opens a version exactly on the days the
  key's state changed in a tracked column (:func:`versions_from_states`).

All three are windows and joins over the whole table, with shuffles on the
key only; the per-day mark table has one row per landing day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskledger.functions.cleanse import tracked_changed
from riskledger.operators.dedup import latest_per_key
from riskledger.runtime import NEVER_LOADED, OPEN_END


def load_marks_by_day(df: DataFrame, day_col: str, ts_col: str, initial: dt.date | None = NEVER_LOADED) -> DataFrame:
    """One row per landing day with the mark in force when that day loads.

    The mark is the greatest ``ts_col`` landed on earlier days, or
    ``initial`` before anything landed (NULL when ``initial`` is None).  The result has one row per distinct
    landing day, so its size is bounded by the calendar, not by the data.
    """
    per_day = df.groupBy(day_col).agg(F.max(ts_col).alias("_day_max"))
    earlier = Window.orderBy(day_col).rowsBetween(Window.unboundedPreceding, -1)
    mark = F.max("_day_max").over(earlier)
    if initial is not None:
        mark = F.greatest(mark, F.lit(initial))
    return per_day.select(day_col, mark.alias("mark_date"))


def with_load_marks(df: DataFrame, day_col: str, ts_col: str, initial: dt.date | None = NEVER_LOADED) -> DataFrame:
    """Adds ``mark_date``, the strict load mark in force on each row's landing day."""
    marks = load_marks_by_day(df, day_col, ts_col, initial)
    # One row per landing day: bounded by the calendar, safe to broadcast.
    return df.join(F.broadcast(marks), day_col)


def loaded_rows(df: DataFrame, day_col: str, ts_col: str, initial: dt.date = NEVER_LOADED) -> DataFrame:
    """Rows a daily strict-mark load takes in: change date later than the mark."""
    marked = with_load_marks(df, day_col, ts_col, initial)
    return marked.where(F.col(ts_col) > F.col("mark_date")).drop("mark_date")


def daily_states(df: DataFrame, keys: Sequence[str], day_col: str, order: Sequence[Column]) -> DataFrame:
    """The best loaded row per key and landing day: the stored row after that day."""
    return latest_per_key(df, [*keys, day_col], order)


def versions_from_states(
    states: DataFrame,
    keys: Sequence[str],
    day_col: str,
    tracked: Mapping[str, object],
) -> DataFrame:
    """Type 2 versions from a key's successive daily states.

    A state opens a version when it is the key's first, or when a tracked
    column differs from the state before it (``tracked`` maps each column to
    the value NULL is read as, or None for a null-safe comparison).  Adds
    ``scd_start_date`` (the day), ``scd_end_date`` (the next version's day,
    or 9999-12-31) and ``is_current``.
    """
    by_day = Window.partitionBy(*keys).orderBy(day_col)
    prev = {c: F.lag(c).over(by_day) for c in tracked}
    first = F.lag(F.lit(1)).over(by_day).isNull()
    opens = first | tracked_changed(prev, {c: F.col(c) for c in tracked}, tracked)
    versions = states.withColumn("_opens", opens).where("_opens").drop("_opens")
    next_start = F.lead(day_col).over(by_day)
    return (
        versions.withColumn("scd_start_date", F.col(day_col))
        .withColumn("scd_end_date", F.coalesce(next_start, F.lit(OPEN_END)))
        .withColumn("is_current", F.when(next_start.isNull(), 1).otherwise(0))
    )


def state_intervals(states: DataFrame, keys: Sequence[str], day_col: str) -> DataFrame:
    """Turns daily states into validity intervals ``[valid_from, valid_to)``."""
    by_day = Window.partitionBy(*keys).orderBy(day_col)
    return states.withColumn("valid_from", F.col(day_col)).withColumn(
        "valid_to", F.coalesce(F.lead(day_col).over(by_day), F.lit(OPEN_END))
    )


def as_of_join(
    left: DataFrame,
    right_intervals: DataFrame,
    on: str,
    left_day: str,
    columns: Sequence[str],
) -> DataFrame:
    """Left join each row to the right-hand interval valid on its day.

    ``right_intervals`` carries ``valid_from``/``valid_to`` per key, so each
    left row matches at most one interval: the output never fans out.  The
    equi-join on ``on`` lets adaptive execution split a skewed key.
    """
    r = right_intervals.select(
        F.col(on).alias("_aj_key"), "valid_from", "valid_to", *[F.col(c).alias(f"_aj_{c}") for c in columns]
    )
    cond = (
        (F.col(on) == F.col("_aj_key"))
        & (F.col(left_day) >= F.col("valid_from"))
        & (F.col(left_day) < F.col("valid_to"))
    )
    joined = left.join(r, cond, "left")
    return joined.select(*left.columns, *[F.col(f"_aj_{c}").alias(c) for c in columns])


def snapshot_as_of(versions: DataFrame, as_of: dt.date) -> DataFrame:
    """The versions valid on a date: ``scd_start_date <= d < scd_end_date``."""
    d = F.lit(as_of)
    return versions.where((F.col("scd_start_date") <= d) & (d < F.col("scd_end_date")))
