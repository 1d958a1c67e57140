"""Tables stored in buckets by key, of which a load rewrites only those it changes.

Layout of such a table::

    part=current/bucket=b007of016/   rows whose key falls into the bucket
    part=closed/bucket=<load>/       versions that one load closed; never rewritten
    _taken/<batch>                   an empty file per batch the table has taken in

A load writes its buckets beside the table, marks them as complete and then
moves them into place one by one, together with the names of the batches it
took.  If it stops before the mark, the table is as it was; if it stops
after, the next access moves the rest.  So rows and names always agree, and
a batch is never taken in twice.  Buckets that were replaced are kept aside,
as by :func:`riskledger.sources.tables.replace_table`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskledger.sources.tables import (
    beside,
    create_marker,
    find_paths,
    finish_replacement,
    list_names,
    move,
    path_exists,
    table_exists,
    table_writer,
)

CURRENT, CLOSED = "current", "closed"
_COMPLETE = "_COMPLETE"
#: The folder of a table that names the batches it has taken in.
TAKEN = "_taken"


def taken_batches(spark: SparkSession, path: str) -> set[str]:
    """The batches that the table at ``path`` has taken in."""
    finish_interrupted(spark, path)
    return set(list_names(spark, f"{path}/{TAKEN}"))


def bucket_count(spark: SparkSession, path: str) -> int | None:
    """The number of buckets of the table at ``path``; None if it is not stored in buckets."""
    names = list_names(spark, f"{path}/part={CURRENT}")
    return int(names[0].rpartition("of")[2]) if names else None


def bucket_name(keys: Sequence[str], buckets: int) -> Column:
    number = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string")
    return F.concat(F.lit("b"), F.lpad(number, 5, "0"), F.lit(f"of{buckets:05d}"))


def read_buckets(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows, with the partition columns ``part`` and ``bucket``."""
    return spark.read.schema(T.StructType([*schema.fields]).add("part", "string").add("bucket", "string")).parquet(path)


def _move_buckets(spark: SparkSession, path: str, tag: str) -> None:
    staging, aside = beside(path, "_staging", tag), beside(path, "_replaced", tag)
    for part in list_names(spark, staging):
        if part != TAKEN and not part.startswith("part="):
            continue
        for name in list_names(spark, f"{staging}/{part}"):
            if path_exists(spark, f"{path}/{part}/{name}"):
                move(spark, f"{path}/{part}/{name}", f"{aside}/{part}/{name}")
            move(spark, f"{staging}/{part}/{name}", f"{path}/{part}/{name}")
    move(spark, f"{staging}/{_COMPLETE}", f"{aside}/{_COMPLETE}")


def finish_interrupted(spark: SparkSession, path: str) -> None:
    """Moves the rest of a complete load that stopped while it was moving its buckets."""
    for found in find_paths(spark, f"{beside(path, '_staging', '?' * 12)}/{_COMPLETE}"):
        _move_buckets(spark, path, found.split("/")[-2][-12:])


def merge_buckets(
    path: str,
    schema: T.StructType,
    keys: Sequence[str],
    changes: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    buckets: int,
    batches: Iterable[str] = (),
) -> None:
    """Merges ``changes`` into the table at ``path``, rewriting only the buckets of their keys.

    ``merge`` gets the stored current rows of these buckets and returns what
    replaces them.  Of its result, rows with ``is_current`` 0 are closed
    versions: they are added to the closed part, which no later load reads
    or writes.  A table that is not in buckets yet is rewritten as a whole.
    Each task writes its own file per bucket, so ``merge`` should return rows
    that it has shuffled by key (:func:`riskledger.operators.dedup.gather`):
    they are not shuffled again.
    ``batches`` are the names of what the table takes in by this load.
    """
    spark = changes.sparkSession
    finish_interrupted(spark, path)
    tag = uuid.uuid4().hex[:12]
    stored_buckets = bucket_count(spark, path)
    whole = stored_buckets is None and table_exists(spark, path)
    name = bucket_name(keys, stored_buckets or buckets)
    if stored_buckets:
        # At most as many names as there are buckets.
        touched = [r[0] for r in changes.select(name).distinct().collect()]
        target = read_buckets(spark, path, schema).where((F.col("part") == CURRENT) & F.col("bucket").isin(touched)).select(*schema.fieldNames())
    elif whole:
        target = spark.read.schema(schema).parquet(path)
    else:
        target = spark.createDataFrame([], schema)
    rows = merge(target).select(*schema.fieldNames())
    closed = F.col("is_current") == 0 if "is_current" in schema.fieldNames() else F.lit(False)
    placed = rows.withColumn("part", F.when(closed, CLOSED).otherwise(CURRENT)).withColumn("bucket", F.when(closed, tag).otherwise(name))
    staging = beside(path, "_staging", tag)
    table_writer(placed).partitionBy("part", "bucket").parquet(staging)
    for batch in {*batches, *(taken_batches(spark, path) if whole else ())}:
        create_marker(spark, f"{staging}/{TAKEN}/{batch}")
    if whole:
        finish_replacement(spark, path, tag)
    else:
        create_marker(spark, f"{staging}/{_COMPLETE}")
        _move_buckets(spark, path, tag)
