"""Data-quality profiles: one aggregate pass per table.

All counts come from a single ``agg`` per table (partial aggregation on the
map side, one small final stage), and are 0 rather than NULL on an empty
table.  Distinct key counts are exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskledger.functions.cleanse import is_blank


def null_or_blank(df: DataFrame, column: str) -> Column:
    """NULL, or (for text) empty or space-only."""
    field = df.schema[column]
    if isinstance(field.dataType, T.StringType):
        return is_blank(column)
    return F.col(column).isNull()


def key_metrics(key: Column | str) -> list[Column]:
    """``row_count``, ``null_pk`` (NULL or blank keys) and ``duplicate_pk``.

    ``duplicate_pk`` is rows minus distinct non-NULL keys, so NULL keys and
    repeated versions of a key both count.
    """
    key = F.col(key) if isinstance(key, str) else key
    rows = F.count(F.lit(1))
    return [
        rows.alias("row_count"),
        F.count_if(is_blank(key)).cast("long").alias("null_pk"),
        (rows - F.count_distinct(key)).alias("duplicate_pk"),
    ]


def profile_table(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: key metrics plus a NULL-or-blank count ``null_<column>`` per column."""
    columns = list(columns) if columns is not None else df.columns
    per_column = [F.count_if(null_or_blank(df, c)).cast("long").alias(f"null_{c}") for c in columns]
    return df.agg(*key_metrics(key), *per_column)


def to_long(one_row: DataFrame, id_cols: Mapping[str, str], value_name: str = "metric_value") -> DataFrame:
    """Unpivots a one-row profile into ``(ids..., metric, value)`` rows."""
    metrics = [c for c in one_row.columns if c not in id_cols]
    base = one_row.select(*[F.lit(v).alias(k) for k, v in id_cols.items()], *metrics)
    return base.unpivot(list(id_cols), metrics, "metric", value_name)
