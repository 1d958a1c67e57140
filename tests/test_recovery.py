"""Loads after failed gates, facts that wait for their policy, files with changed columns, and profiles that add up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskledger.operators.sketches import estimates, merge_sketches, sketch_columns
from riskledger.plans import recovery
from riskledger.schemas import CLAIM_SOURCE_COLUMNS
from riskledger.sources import files
from riskledger.streaming.silver_stream import run_silver_stream

D = dt.date


def test_monthly_runs_take_in_what_earlier_ones_held_back(spark):
    rows = [
        ("a", "2020-01-05 00:00", "2020-01-01"), ("b", "2020-01-31 23:59", None), ("a", "2020-02-01 00:00", "2020-01-20"),
        (" ", "2020-02-02 00:00", "2020-02-01"), ("c", "2020-02-03 00:00", "2020-02-01"), ("d", "2020-04-30 00:00", "2020-04-01"),
        ("", "2020-05-01 00:00", "2020-04-01"),
    ]
    landed = spark.createDataFrame([(k, dt.datetime.fromisoformat(t), c) for k, t, c in rows], "id string, batch_ts timestamp, changed string")
    landed = landed.withColumn("run_date", recovery.monthly_run("batch_ts", D(2020, 2, 1)))
    runs = recovery.run_results(landed, "id", [], D(2020, 2, 1), D(2020, 6, 1)).cache()
    taken = recovery.taken_rows(landed, runs)
    counts = recovery.rows_after_runs(taken, runs, F.col("id"), F.col("changed").cast("date"))
    got = sorted(tuple(r) for r in runs.join(counts, "run_date").select("run_date", "landed_rows", "check_status", "waiting_rows", "silver_rows").collect())
    assert got == [
        (D(2020, 2, 1), 2, "PASS", 0, 1),
        (D(2020, 3, 1), 3, "FAIL", 3, 1),
        (D(2020, 4, 1), 0, "FAIL", 3, 1),
        (D(2020, 5, 1), 1, "PASS", 0, 3),
        (D(2020, 6, 1), 1, "FAIL", 1, 3),
    ]
    assert taken.count() == 6


def test_versions_take_the_ids_of_the_policy_on_its_arrival(spark):
    states = spark.createDataFrame(
        [("P1", D(2020, 1, 5), "C1", "A1", None), ("P1", D(2020, 2, 1), "C1", "A9", "V1"), ("P2", D(2020, 1, 1), "C2", "A2", "V2")],
        "policy_id string, _day date, customer_id string, agent_id string, coverage_id string",
    )
    facts = spark.createDataFrame(
        [("early", "P1", D(2020, 1, 4), None, None, None), ("same day", "P1", D(2020, 1, 5), "C1", "A1", None),
         ("late", "P2", D(2020, 3, 1), "C2", "A2", "V2"), ("never", "P3", D(2020, 3, 1), None, None, None), ("none", None, D(2020, 3, 1), None, None, None)],
        "claim_id string, policy_id string, scd_start_date date, customer_id string, agent_id string, coverage_id string",
    )
    got = {r.claim_id: (r._waited, r.attached_on, r.customer_id, r.agent_id, r.coverage_id) for r in recovery.attach_policies(facts, states, "_day").collect()}
    assert got == {
        "early": (True, D(2020, 1, 5), "C1", "A1", None), "same day": (False, None, "C1", "A1", None), "late": (False, None, "C2", "A2", "V2"),
        "never": (True, None, None, None, None), "none": (True, None, None, None, None),
    }


def test_claims_of_one_large_policy_are_joined_by_several_tasks(spark):
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
    }
    ids = ["cast(null as string) customer_id", "cast(null as string) agent_id", "cast(null as string) coverage_id"]
    facts = spark.range(0, 40000, 1, 8).selectExpr("cast(id as string) claim_id", "'P' || if(id % 10 = 0, id, 1) policy_id", "date'2020-01-01' scd_start_date", *ids)
    states = spark.range(100).selectExpr("'P' || id policy_id", "date'2020-01-05' _day", *ids)
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        attached = recovery.attach_policies(facts, states, "_day")
        assert len(attached.collect()) == 40000
        assert "SortMergeJoin(skew=true)" in attached._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_files_are_read_by_their_own_header(spark, scratch):
    path = f"{scratch}/bronze"
    files.land_csv_batch(spark.createDataFrame([("1", 'x,"y"\n', None)], "id string, a string, b string"), path, dt.datetime(2020, 1, 2, 3))
    files.land_csv_batch(spark.createDataFrame([("new", "B", "2")], "extra string, b string, id string"), path, dt.datetime(2021, 1, 2, 3))
    files.land_csv_batch(spark.createDataFrame([], "b string, id string"), path, dt.datetime(2022, 1, 2, 3))
    got = {tuple(r) for r in files.scan_csv_raw(spark, path, ["b", "id", "a"], batch_time=True).collect()}
    assert got == {(None, "1", 'x,"y"\n', dt.datetime(2020, 1, 2, 3)), ("B", "2", None, dt.datetime(2021, 1, 2, 3))}
    assert [r.a for r in files.scan_csv_raw(spark, f"{path}/batch_ts=20200102030000", ["a"]).collect()] == ['x,"y"\n']


def test_a_stream_stops_at_a_file_with_other_columns(spark, scratch):
    columns = [*CLAIM_SOURCE_COLUMNS[::-1], "batch_ts"]
    files.land_csv_snapshot(spark.createDataFrame([("x",) * len(columns)], ", ".join(f"{c} string" for c in columns)), f"{scratch}/bronze")
    with pytest.raises(PySparkException, match="(?i)header"):
        run_silver_stream(spark, f"{scratch}/bronze", f"{scratch}/checkpoint", f"{scratch}/silver", "claims", D(2025, 1, 1))


def test_profiles_of_parts_add_up(spark):
    # Invented values: numbers in several forms, words and blanks.
    values = [None, "", "  ", "n/a", "1e5", "NaN", " 12.50 ", "-3", "+4.", ".5"] + [str(i) for i in range(2000)]
    df = spark.createDataFrame([(i % 3, v, v) for i, v in enumerate(values)], "part int, amount string, label string")
    parts = sketch_columns(df, "part", ["amount", "label"], ["amount"])
    whole = {r.column_name: r for r in estimates(merge_sketches(parts, ["column_name"])).collect()}
    assert (whole["amount"].row_count, whole["amount"].blank_count) == (2010, 3)
    assert abs(whole["amount"].distinct_estimate - 2007) < 60 and abs(whole["amount"].median_estimate - 997) < 20
    assert whole["label"].median_estimate is None
    none = estimates(sketch_columns(df.where("label = 'n/a'"), "part", ["amount"], ["amount"])).first()
    assert (none.distinct_estimate, none.median_estimate) == (1, None)
