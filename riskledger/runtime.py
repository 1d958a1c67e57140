"""Session helpers: the shared work folder and UTC date arithmetic."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

OPEN_END = dt.date(9999, 12, 31)
NEVER_LOADED = dt.date(1900, 1, 1)


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and staging copies.

    Uses the cluster's checkpoint folder (``spark.checkpoint.dir``), which on
    a cluster is shared storage every executor can reach.  When none is
    configured, a session in one process (master ``local``) gets a private
    folder, and a cluster an error: its executors share no local disk.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        else:
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskledger-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark)}/riskledger/{name}-{uuid.uuid4().hex[:12]}"


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_midnight(d: Column | str) -> Column:
    """The timestamp of UTC midnight at the start of a date."""
    d = F.col(d) if isinstance(d, str) else d
    return F.timestamp_seconds(F.unix_date(d).cast("long") * F.lit(86400))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def checkpoint(df):
    """Materialises ``df`` in the shared work folder and cuts its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
