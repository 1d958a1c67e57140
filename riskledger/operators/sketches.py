"""Column profiles that add up: exact counts, distinct values and medians from mergeable sketches.

A profile is taken once per group of rows, such as a month, and stored.
Profiles of longer periods follow from the stored ones without reading any
row again.  Distinct counts have a standard error of 0.8 %, medians a rank
error below 0.5 %.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.functions.cleanse import is_blank

#: Distinct counts use 2 ** this many registers; the median sketch keeps about three times QUANTILE_SIZE values.
DISTINCT_BITS = 14
QUANTILE_SIZE = 800

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _number(column: str) -> Column:
    """The value as a number if it is written as a decimal one, outer spaces aside."""
    text = F.trim(F.col(column))
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def sketch_columns(df: DataFrame, group: str, columns: Sequence[str], amounts: Sequence[str]) -> DataFrame:
    """One row per group and text column: (group, column_name, row_count, blank_count, distinct_sketch, value_sketch).

    ``value_sketch`` is NULL for columns not in ``amounts``.  One pass over
    the rows, with partial aggregation before the shuffle.
    """
    measures = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        blank = is_blank(c)
        measures += [F.count_if(blank).alias(f"_blank{i}"), F.hll_sketch_agg(F.when(~blank, F.col(c)), F.lit(DISTINCT_BITS)).alias(f"_distinct{i}")]
        if c in amounts:
            measures.append(F.kll_sketch_agg_double(_number(c), F.lit(QUANTILE_SIZE)).alias(f"_values{i}"))
    per_column = [
        F.struct(
            F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"), F.col(f"_blank{i}").alias("blank_count"),
            F.col(f"_distinct{i}").alias("distinct_sketch"),
            (F.col(f"_values{i}") if c in amounts else F.lit(None).cast("binary")).alias("value_sketch"),
        )
        for i, c in enumerate(columns)
    ]
    return df.groupBy(group).agg(*measures).select(group, F.explode(F.array(*per_column)).alias("_c")).select(group, "_c.*")


def merge_sketches(profiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Profiles of larger groups from those of their parts."""
    return profiles.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), F.sum("blank_count").alias("blank_count"),
        F.hll_union_agg("distinct_sketch").alias("distinct_sketch"),
        F.kll_merge_agg_double("value_sketch", F.lit(QUANTILE_SIZE)).alias("value_sketch"),
    )


def estimates(profiles: DataFrame) -> DataFrame:
    """Replaces the sketches by ``distinct_estimate`` and ``median_estimate`` (NULL without any number)."""
    median = F.when(F.kll_sketch_get_n_double("value_sketch") > 0, F.kll_sketch_get_quantile_double("value_sketch", F.lit(0.5)))
    return profiles.select(
        *[c for c in profiles.columns if not c.endswith("_sketch")],
        F.hll_sketch_estimate("distinct_sketch").cast("double").alias("distinct_estimate"),
        median.alias("median_estimate"),
    )
