"""Row filters and projections shared by the table jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskledger.functions.cleanse import cut, is_blank


def conform_schema(df: DataFrame, schema: T.StructType, widths: Mapping[str, int] | None = None) -> DataFrame:
    """Selects, orders and casts columns to ``schema``; cuts text to its width.

    Columns missing from ``df`` become typed NULLs.
    """
    widths = widths or {}
    cols = []
    for field in schema.fields:
        c = F.col(field.name) if field.name in df.columns else F.lit(None)
        if field.name in widths:
            c = cut(c, widths[field.name])
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def flatten_paths(df: DataFrame, paths: Sequence[tuple[str, str]]) -> DataFrame:
    """Maps nested field paths to flat columns; a missing parent object gives NULL."""
    return df.select(*[F.col(path).alias(name) for path, name in paths])


def drop_blank_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drops rows whose key is NULL, empty or only spaces (surviving keys are not trimmed)."""
    keep = F.lit(True)
    for k in keys:
        keep = keep & ~is_blank(k)
    return df.where(keep)


def filter_after_mark(df: DataFrame, ts_col: str, mark: dt.date, inclusive: bool = False) -> DataFrame:
    """Keeps rows changed after the mark (``>``, or ``>=`` when inclusive); NULL dates drop out."""
    ts = F.col(ts_col)
    return df.where(ts >= F.lit(mark) if inclusive else ts > F.lit(mark))


def split_current_history(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current versions (``is_current = 1``) and expired ones."""
    current = F.col("is_current") == 1
    return versions.where(current), versions.where(~current)


def stamp_load_date(df: DataFrame, name: str, run_date: dt.date) -> DataFrame:
    """Adds or replaces a load-date column (``silver_load_date``, ``gold_load_date``)."""
    return df.withColumn(name, F.lit(run_date))
