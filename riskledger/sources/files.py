"""Reading source files and landing bronze copies.

Bronze CSV is written with every field quoted and NULL written as ``\\N``,
so empty text and NULL stay distinct and leading or trailing spaces survive
a round trip.  Line breaks inside a value are written as two characters, so
that a row stays on one line and large files still split.  JSON is landed as JSON Lines, which splits across tasks,
unlike one multi-line document.
"""

from __future__ import annotations

import csv
import datetime as dt
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARK = "\\N"

_CSV_WRITE = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "nullValue": NULL_MARK,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}

_CSV_READ = {
    "header": True,
    "escape": '"',
    "nullValue": NULL_MARK,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


#: How characters that would break a line, and the mark itself, are written.
_WRITTEN = [("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r")]


def escape_breaks(text: F.Column) -> F.Column:
    """Text on one line: backslash as ``\\s``, line feed as ``\\n``, carriage return as ``\\r``."""
    for plain, written in _WRITTEN:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def restore_breaks(text: F.Column) -> F.Column:
    """Undoes :func:`escape_breaks`."""
    for plain, written in reversed(_WRITTEN):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def _as_text(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False")).alias(field.name)
    return escape_breaks(c.cast("string")).alias(field.name)


def _typed(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return c
    return F.trim(c).cast(field.dataType).alias(field.name)


def load_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|") -> DataFrame:
    """Bulk-loads delimited files with a header, binding columns by position.

    Fields are read as text and then cast to ``schema`` (so booleans may be
    ``1``/``0`` or words); an empty field is NULL.  A line with the wrong
    number of fields, or a value that does not cast, fails the load.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.csv(
        path, schema=text_schema, sep=sep, header=True, quote="\u0000", mode="FAILFAST", enforceSchema=True,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    return raw.select(*[_typed(f) for f in schema.fields])


def land_csv_snapshot(df: DataFrame, path: str) -> None:
    """Overwrites a bronze CSV snapshot: header, quoted fields, booleans as words."""
    df.select(*[_as_text(f) for f in df.schema.fields]).write.mode("overwrite").options(**_CSV_WRITE).csv(path)


def batch_name(run_ts: dt.datetime) -> str:
    """A batch folder name from the UTC run time: ``yyyyMMddHHmmss``."""
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return run_ts.strftime("%Y%m%d%H%M%S")


def land_csv_batch(df: DataFrame, root: str, run_ts: dt.datetime) -> str:
    """Adds one bronze batch under ``root/batch_ts=<run time>``, keeping others.

    Rerunning the same run time replaces only that batch, so a retry is
    idempotent.  Returns the batch folder.
    """
    path = f"{root.rstrip('/')}/batch_ts={batch_name(run_ts)}"
    land_csv_snapshot(df, path)
    return path


def header_layouts(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files under ``path`` by the column names of their first line.

    Only names of files and distinct headers reach the driver.
    """
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("line"))
    first = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "line").alias("header"))
    layouts: dict[tuple[str, ...], list[str]] = {}
    for row in first.orderBy("file_path").collect():
        names = next(csv.reader([row["header"].removeprefix("\ufeff")]), [])
        layouts.setdefault(tuple(names), []).append(unquote(row["file_path"]))
    return layouts


def scan_csv_raw(spark: SparkSession, path: str, columns: Sequence[str], batch_time: bool = False) -> DataFrame:
    """Reads bronze CSV as text, binding columns by the header of each file.

    So files may have the columns in any order.  A column that a file lacks
    is NULL for its rows, and one that is not asked for is left out.  With
    ``batch_time``, adds ``batch_ts``, which the folder of a batch names
    (see :func:`land_csv_batch`).
    """
    found = [restore_breaks(F.col(c)).alias(c) for c in columns]
    if batch_time:
        name = F.regexp_extract("_metadata.file_path", "/batch_ts(?:=|%3D)([0-9]{14})/", 1)
        found.append(F.to_timestamp(F.concat(name, F.lit("+0000")), "yyyyMMddHHmmssZ").alias("batch_ts"))
    scans = []
    for header, files in header_layouts(spark, path).items():
        text_schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        rows = spark.read.options(**_CSV_READ).schema(text_schema).csv(files)
        scans.append(rows.withColumns({c: F.lit(None).cast("string") for c in columns if c not in header}).select(*found))
    if not scans:
        fields = ", ".join([*(f"`{c}` string" for c in columns), *(["batch_ts timestamp"] if batch_time else [])])
        return spark.createDataFrame([], fields)
    return reduce(DataFrame.unionByName, scans)


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads bronze CSV by header name and casts to the declared types."""
    return scan_csv_raw(spark, path, schema.fieldNames()).select(*[_typed(f) for f in schema.fields])


def land_json_snapshot(df: DataFrame, path: str) -> None:
    """Overwrites a bronze JSON copy as JSON Lines (one document per line)."""
    df.write.mode("overwrite").option("encoding", "UTF-8").json(path)


def scan_json_documents(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Reads JSON documents under a declared nested schema; missing fields read as NULL."""
    return spark.read.schema(schema).option("multiLine", multi_line).option("mode", "FAILFAST").json(path)
