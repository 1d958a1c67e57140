"""Extracts from an operational database over JDBC.

Full extracts (agent, coverage) and change extracts (policy, claims) read
in parallel: the table is split into ``num_partitions`` ranges of a numeric
or date column, each read by its own task.  A change extract pushes the
strict ``modified_date > mark`` filter down into the database query.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int = 1,
) -> DataFrame:
    """Reads a whole table, split into ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def read_changes(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    mark: dt.date,
    ts_col: str = "modified_date",
    **partitioning,
) -> DataFrame:
    """Rows changed strictly after the mark; the filter runs inside the database."""
    source = read_table(spark, url, table, properties, **partitioning)
    return source.where(source[ts_col] > mark)
