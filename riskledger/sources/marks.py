"""The load-mark control table: one ``(table_name, last_load_date)`` per table.

Marks are batch bookmarks at UTC midnight.  They only ever move forward,
except when a rebuild rewinds them on purpose.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.runtime import NEVER_LOADED, as_date, utc_date, utc_midnight
from riskledger.schemas import LOAD_MARKS

MARKED_TABLES = ["customer", "policy", "claims", "silver_customer", "silver_policy", "silver_claims"]
SILVER_MARKS = ["silver_customer", "silver_policy", "silver_claims"]


def mark_date(marks: DataFrame, table_name: str, default: dt.date = NEVER_LOADED) -> dt.date:
    """The mark of one table as a UTC date (one row reaches the driver)."""
    row = marks.where(F.col("table_name") == table_name).select(utc_date("last_load_date").alias("d")).first()
    return as_date(row["d"]) if row and row["d"] is not None else default


def set_marks(marks: DataFrame, values: Mapping[str, dt.date], seed: Sequence[str] = ()) -> DataFrame:
    """Sets the named marks, and seeds ``seed`` tables that have no row.

    ``values`` maps table names to the date their mark is set to; seeded
    tables start at 1900-01-01 (never loaded).  Other rows keep their value.
    """
    spark = marks.sparkSession
    names = sorted(set(values) | set(seed))
    updates = spark.createDataFrame(
        [(n, values.get(n), n in values) for n in names],
        "table_name string, _new date, _set boolean",
    )
    joined = marks.join(updates, "table_name", "full_outer")
    value = (
        F.when(F.col("_set"), utc_midnight("_new"))
        .when(F.col("last_load_date").isNull(), utc_midnight(F.lit(NEVER_LOADED)))
        .otherwise(F.col("last_load_date"))
    )
    return joined.select("table_name", value.alias("last_load_date"))


def reset_marks(marks: DataFrame) -> DataFrame:
    """Seeds missing marks and rewinds the three silver marks to never-loaded."""
    return set_marks(marks, {t: NEVER_LOADED for t in SILVER_MARKS}, seed=MARKED_TABLES)


def advance_marks(marks: DataFrame, newest: DataFrame) -> DataFrame:
    """Moves marks forward to the newest change landed, never backwards.

    ``newest`` has ``(table_name, newest_date)`` with the greatest change
    date a load landed (NULL when it landed nothing, leaving the mark).
    """
    joined = marks.join(newest, "table_name", "left")
    moved = F.greatest(F.col("last_load_date"), utc_midnight("newest_date"))
    return joined.select("table_name", F.coalesce(moved, F.col("last_load_date")).alias("last_load_date"))


def newest_change(df: DataFrame, table_name: str, ts_col: str = "modified_date") -> DataFrame:
    """``(table_name, newest_date)``: the greatest change date in a landed batch."""
    return df.agg(F.max(ts_col).alias("newest_date")).select(
        F.lit(table_name).alias("table_name"), "newest_date"
    )


def empty_marks(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LOAD_MARKS)
