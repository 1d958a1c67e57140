"""Latest row per key and bag unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first(*cols: str | Column) -> list[Column]:
    """Descending sort expressions with NULL lowest (sorted last)."""
    out = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        out.append(c.desc_nulls_last())
    return out


def gather(df: DataFrame, *keys: str) -> DataFrame:
    """Brings the rows of each key together before anything is sorted.

    Windows per key (or per key and more) on the result need no further
    shuffle, and sort one shuffle partition at a time, which adaptive
    execution keeps to an even size.  Without it each scan task sorts its
    whole share of the input first, so wide rows take memory in proportion to it.
    """
    return df.repartition(*keys)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keeps the first row per key under ``order`` (a full tie-break).

    Written as ``row_number() == 1`` so Catalyst plans a window group limit:
    each map task keeps only its best row per key before the shuffle, so a
    hot key costs one row per task in the exchange, not all of its rows.
    That needs a sort before the shuffle: :func:`gather` wide rows with few
    rows per key first.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Bag union binding columns by name; missing columns become NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
