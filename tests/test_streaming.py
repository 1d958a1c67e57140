"""The bronze-to-silver file stream equals the batch silver load, across restarts."""

from __future__ import annotations

import datetime as dt
import os

from riskledger.plans import silver
from riskledger.schemas import CLAIM_SOURCE_COLUMNS
from riskledger.sources.files import land_csv_snapshot
from riskledger.sources.tables import find_paths
from riskledger.streaming.silver_stream import refresh_status_counts, run_silver_stream

RUN_DATE = dt.date(2025, 2, 1)


def _claims(spark):
    # Made-up claim changes: versions, a repeat, a blank key and a blank change date.
    base = {c: None for c in CLAIM_SOURCE_COLUMNS}
    rows = []
    for cid, status, modified, batch in [
        ("CLM1", "Open", "2024-01-01", "2024-01-02 02:00:00"),
        ("CLM1", "Closed", "2024-01-05", "2024-01-06 02:00:00"),
        ("CLM1", "Closed", "2024-01-05", "2024-01-07 02:00:00"),
        ("CLM2", "Open", "2024-01-03", "2024-01-04 02:00:00"),
        ("CLM2", "Reopened", "2024-01-03", "2024-01-06 02:00:00"),
        (" ", "Open", "2024-01-03", "2024-01-04 02:00:00"),
        ("CLM3", "Open", " ", "2024-01-04 02:00:00"),
        ("CLM4", "Pending", "2024-01-02", "2024-01-07 02:00:00"),
    ]:
        row = dict(base, claim_id=cid, claim_number="N", policy_id="POL1", claim_status=status, modified_date=modified,
                   reserve_amount="10.5")
        rows.append(tuple(row[c] for c in CLAIM_SOURCE_COLUMNS) + (dt.datetime.fromisoformat(batch),))
    schema = ", ".join(f"{c} string" for c in CLAIM_SOURCE_COLUMNS) + ", batch_ts timestamp"
    return spark.createDataFrame(rows, schema)


def _land(claims, folder, days):
    from pyspark.sql import functions as F

    for day in days:
        batch = claims.where(F.to_date("batch_ts") == F.lit(day)).withColumn(
            "batch_ts", F.date_format("batch_ts", "yyyy-MM-dd'T'HH:mm:ssXXX")
        )
        land_csv_snapshot(batch, f"{folder}/batch={day.strftime('%Y%m%d')}")


def test_stream_with_restart_equals_batch(spark, scratch):
    claims = _claims(spark)
    days = sorted({r[0] for r in claims.selectExpr("to_date(batch_ts)").collect()})
    bronze, ckpt, out, counts = (os.path.join(scratch, p) for p in ("bronze", "ckpt", "silver", "counts"))
    _land(claims, bronze, days[:2])
    run_silver_stream(spark, bronze, ckpt, out, "claims", RUN_DATE, extra_step=refresh_status_counts(out, counts))
    _land(claims, bronze, days[2:])
    run_silver_stream(spark, bronze, ckpt, out, "claims", RUN_DATE, extra_step=refresh_status_counts(out, counts))
    # Nothing new: a third run must change nothing.
    run_silver_stream(spark, bronze, ckpt, out, "claims", RUN_DATE, extra_step=refresh_status_counts(out, counts))
    streamed = sorted(map(tuple, spark.read.parquet(out).collect()), key=str)
    batch = sorted(map(tuple, silver.silver_claims(claims, RUN_DATE).collect()), key=str)
    assert streamed == batch
    assert {r.claim_id: r.claim_status for r in spark.read.parquet(out).collect()} == {
        "CLM1": "Closed", "CLM2": "Reopened", "CLM4": "Pending"
    }
    assert {r.claim_status: r.claim_count for r in spark.read.parquet(counts).collect()} == {
        "Closed": 1, "Reopened": 1, "Pending": 1
    }


def test_the_tables_of_a_stream_are_packed_tightly(spark, scratch):
    bronze, ckpt, out = (os.path.join(scratch, p) for p in ("bronze", "ckpt", "silver"))
    _land(_claims(spark), bronze, [dt.date(2024, 1, 4)])
    run_silver_stream(spark, bronze, ckpt, out, "claims", RUN_DATE)
    for table in (out, f"{out}_newest"):
        files = find_paths(spark, f"{table}/part-*")
        assert files and all(f.endswith(".zstd.parquet") for f in files)
