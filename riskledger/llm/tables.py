"""Reading the text tables and writing intermediate ones."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.runtime import new_run_dir

#: White space that separates words: space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows of a few numbers that may be sent to all tasks: some 50 MB.
SENT_ROWS = 2_000_000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps start from the files: nothing above is computed again, and
    a lost executor costs no more than the step at hand.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame) -> DataFrame:
    """A stored table of narrow rows, marked to be sent to all tasks if it has at most ``SENT_ROWS`` of them.

    A join with it then moves nothing of the other side; with a longer table
    both sides are shuffled.
    """
    return F.broadcast(df) if df.count() <= SENT_ROWS else df


def pieces(column: pa.Array, size: int = 256) -> Iterator[list]:
    """The values of an Arrow column as lists of at most ``size``, so that few are held as Python objects at a time."""
    for start in range(0, len(column), size):
        yield column.slice(start, size).to_pylist()
