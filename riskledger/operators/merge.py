"""Upserts and slowly changing dimension merges.

All merges are pure functions of DataFrames: the caller reads the stored
table, merges, and writes the result through a staging copy
(:func:`riskledger.sources.tables.replace_table`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.functions.cleanse import tracked_changed
from riskledger.operators.dedup import gather, latest_per_key, union_batches
from riskledger.operators.projection import split_current_history
from riskledger.runtime import OPEN_END


def upsert_latest(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    tie_break: Sequence[Column] = (),
) -> DataFrame:
    """Unions stored and incoming rows and keeps the newest per key.

    Rows are ranked by ``ts_col`` (NULL last), then incoming over stored,
    then ``tie_break`` (which may use columns only ``incoming`` carries).
    Stored keys absent from ``incoming`` survive; nothing is deleted.
    The result has ``target``'s columns.
    """
    columns = target.columns
    both = union_batches(
        target.withColumn("_incoming", F.lit(0)),
        incoming.withColumn("_incoming", F.lit(1)),
    )
    order = [F.col(ts_col).desc_nulls_last(), F.col("_incoming").desc(), *tie_break]
    return latest_per_key(gather(both, *keys), keys, order).select(*columns)


def scd1_merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    run_date: dt.date,
    load_col: str = "gold_load_date",
) -> DataFrame:
    """Type 1 merge: per key the newest row wins, source winning ties.

    Source rows are stamped with ``run_date``; stored keys absent from the
    source survive unchanged; rows with a NULL key are dropped.
    """
    stamped = source.select(*[c for c in target.columns if c != load_col]).withColumn(
        load_col, F.lit(run_date)
    )
    merged = upsert_latest(target, stamped, keys, ts_col)
    key_present = F.lit(True)
    for k in keys:
        key_present = key_present & F.col(k).isNotNull()
    return merged.where(key_present)


def scd2_merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    tracked: Mapping[str, object],
    run_date: dt.date,
    on_missing: str = "keep",
    load_col: str = "gold_load_date",
) -> DataFrame:
    """Type 2 merge of a source (unique per key) into a version history.

    ``target`` has the source's columns plus ``scd_start_date``,
    ``scd_end_date``, ``is_current`` and ``load_col``.  For each source key:
    with no current row a version opens on ``run_date``; if a tracked column
    differs (``tracked`` maps each to the value a NULL is read as, or None
    for a null-safe comparison) the current row closes on ``run_date`` and
    a new version opens; otherwise the current row stays as it is.  Current
    rows whose key is missing from the source stay, or are dropped with
    ``on_missing='drop'``.  Expired history passes through untouched.

    One full outer join of current rows to the source classifies every key;
    each joined row then explodes into one or two output rows.  Into an empty
    (stored) target every source row opens a version, without a join.  Either
    way current rows come out shuffled by key.
    """
    columns = target.columns
    data_cols = [c for c in columns if c not in ("scd_start_date", "scd_end_date", "is_current", load_col)]
    if target.isEmpty():
        opening = {"scd_start_date": run_date, "scd_end_date": OPEN_END, "is_current": 1, load_col: run_date}
        rows = gather(source.select(*data_cols), *keys)
        return rows.select(*data_cols, *[F.lit(v).alias(c) for c, v in opening.items()]).select(*columns)
    current, history = split_current_history(target)

    cur = current.select(*[F.col(c).alias(f"_t_{c}") for c in columns], F.lit(True).alias("_in_t"))
    src = source.select(*[F.col(c).alias(f"_s_{c}") for c in data_cols], F.lit(True).alias("_in_s"))
    cond = [F.col(f"_t_{k}") == F.col(f"_s_{k}") for k in keys]
    joined = cur.join(src, cond, "full_outer")

    in_t = F.col("_in_t").isNotNull()
    in_s = F.col("_in_s").isNotNull()
    changed = tracked_changed(
        {c: F.col(f"_t_{c}") for c in tracked}, {c: F.col(f"_s_{c}") for c in tracked}, tracked
    )

    def stored(end: Column, is_current: Column) -> Column:
        vals = [F.col(f"_t_{c}").alias(c) for c in data_cols]
        return F.struct(
            *vals,
            F.col("_t_scd_start_date").alias("scd_start_date"),
            end.alias("scd_end_date"),
            is_current.alias("is_current"),
            F.col(f"_t_{load_col}").alias(load_col),
        )

    opened = F.struct(
        *[F.col(f"_s_{c}").alias(c) for c in data_cols],
        F.lit(run_date).alias("scd_start_date"),
        F.lit(OPEN_END).alias("scd_end_date"),
        F.lit(1).alias("is_current"),
        F.lit(run_date).alias(load_col),
    )
    keep_missing = F.lit(on_missing == "keep")
    candidates = F.array(
        # unchanged, or missing from the source and kept
        F.when((in_t & in_s & ~changed) | (in_t & ~in_s & keep_missing), stored(F.col("_t_scd_end_date"), F.col("_t_is_current"))),
        # changed: the stored version closes
        F.when(in_t & in_s & changed, stored(F.lit(run_date), F.lit(0))),
        # new key or changed: a version opens
        F.when(in_s & (~in_t | changed), opened),
    )
    rows = joined.select(F.explode(F.filter(candidates, lambda r: r.isNotNull())).alias("_r")).select("_r.*")
    return history.unionByName(rows.select(*columns))
