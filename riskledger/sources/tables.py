"""Parquet tables: full writes, replacement through a staging copy, empty tables.

Replacement never overwrites a path that the new contents are read from:
the result is written to a staging folder first, the old table is moved
aside to a ``_replaced`` folder, and the staging folder is renamed into
place.  A stop between the two moves leaves no table but both copies, under
one tag; the next access finishes the move.  Moved-aside copies are kept (a
rename is cheap and reversible); removing them is left to the operator's
retention policy.  The layout assumes a single writer per table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import types as T

from riskledger.runtime import new_run_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def create_marker(spark: SparkSession, path: str) -> None:
    """An empty file, with its folders."""
    fs, p, _ = _fs(spark, path)
    fs.mkdirs(p.getParent())
    fs.createNewFile(p)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it does not exist."""
    fs, p, _ = _fs(spark, folder)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p)) if fs.exists(p) else []


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob pattern."""
    fs, p, _ = _fs(spark, pattern)
    return sorted(str(s.getPath()) for s in (fs.globStatus(p) or []))


def move(spark: SparkSession, src: str, dst: str) -> None:
    fs, s, jvm = _fs(spark, src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def beside(path: str, folder: str, tag: str) -> str:
    """Where a copy of the table at ``path`` is kept under a tag: next to it, in ``folder``."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{folder}/{name}-{tag}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a replaceable table exists, after finishing an interrupted replacement.

    False only for a table that never was.  One that was moved aside and has
    no finished successor raises an error, so it is never taken for empty.
    """
    if path_exists(spark, path):
        return True
    earlier = find_paths(spark, beside(path, "_replaced", "?" * 12))
    tags = [copy[-12:] for copy in earlier]
    for tag in tags:
        staging = beside(path, "_staging", tag)
        if path_exists(spark, f"{staging}/_SUCCESS"):
            move(spark, staging, path)
            return True
    if tags:
        raise FileNotFoundError(f"{path} was moved aside and not replaced; earlier copies: {', '.join(earlier)}")
    return False


def table_writer(df: DataFrame) -> DataFrameWriter:
    """The writer of all stored tables: Zstandard packs long texts tighter than the default codec."""
    return df.write.option("compression", "zstd")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Full load: writes ``df`` as Parquet over ``path`` and reads it back."""
    table_writer(df).mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a table under its declared schema; absent columns read as NULL."""
    return spark.read.schema(schema).parquet(path)


def create_empty_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Writes a typed zero-row table, so the first merge has a target."""
    return replace_table(spark.createDataFrame([], schema), path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    A join on stored rows shuffles both sides itself, so adaptive execution
    can split a key that holds a large share of them.
    """
    path = new_run_dir(df.sparkSession, name)
    table_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_replacement(df: DataFrame, path: str) -> tuple[str, DataFrame]:
    """Writes the next contents of the table at ``path`` beside it.

    Returns the tag that :func:`finish_replacement` takes, and the staged rows.
    """
    tag = uuid.uuid4().hex[:12]
    staging = beside(path, "_staging", tag)
    table_writer(df).mode("errorifexists").parquet(staging)
    return tag, df.sparkSession.read.parquet(staging)


def replace_table(df: DataFrame, path: str, markers: Iterable[str] = ()) -> DataFrame:
    """Replaces the table at ``path`` with ``df``, which may read ``path``.

    ``df`` is written to a staging folder, the current table (if any) is
    moved aside, and staging is renamed into place.  Returns the new table
    read back, so downstream plans start from the written files.  ``markers``
    are empty files that appear together with the table.
    """
    tag, _ = stage_replacement(df, path)
    for marker in markers:
        create_marker(df.sparkSession, f"{beside(path, '_staging', tag)}/{marker}")
    return finish_replacement(df.sparkSession, path, tag)


def finish_replacement(spark: SparkSession, path: str, tag: str) -> DataFrame:
    """Moves the current table aside and the staged one into its place."""
    staging = beside(path, "_staging", tag)
    if table_exists(spark, path):
        move(spark, path, beside(path, "_replaced", tag))
    move(spark, staging, path)
    return spark.read.parquet(path)
