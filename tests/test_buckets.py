"""Tables in buckets: what a load rewrites, and how an interrupted one ends."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from riskledger.operators.merge import scd2_merge, upsert_latest
from riskledger.sources import buckets as B
from riskledger.sources.tables import find_paths, replace_table, table_writer

PLAIN = T.StructType().add("id", "string").add("value", "integer").add("changed", "date")
VERSIONS = (
    T.StructType().add("id", "string").add("value", "integer").add("scd_start_date", "date").add("scd_end_date", "date")
    .add("is_current", "integer").add("gold_load_date", "date")
)
FIRST, SECOND, THIRD = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def load(spark, path, rows, day, batch):
    changes = spark.createDataFrame([(i, v, day) for i, v in rows], PLAIN)
    B.merge_buckets(path, PLAIN, ["id"], changes, lambda held: upsert_latest(held, changes, ["id"], "changed"), 16, [batch])


def version(spark, path, rows, day):
    source = spark.createDataFrame(rows, "id string, value int")
    B.merge_buckets(path, VERSIONS, ["id"], source, lambda held: scd2_merge(held, source, ["id"], {"value": None}, day), 8)


def files(spark, path):
    return set(find_paths(spark, f"{path}/part=*/bucket=*/part-*"))


def values(spark, path):
    return {r["id"]: r["value"] for r in B.read_buckets(spark, path, PLAIN).where("part = 'current'").collect()}


def test_an_upsert_rewrites_only_the_buckets_of_its_keys(spark, scratch):
    path = f"{scratch}/t"
    load(spark, path, [(f"k{i}", i) for i in range(200)], FIRST, "a")
    before = files(spark, path)
    load(spark, path, [("k7", -7), ("k7-new", 1)], SECOND, "b")
    after = files(spark, path)
    assert 14 <= len({f.split("/")[-2] for f in before & after}) < 16
    assert values(spark, path) == {f"k{i}": i for i in range(200)} | {"k7": -7, "k7-new": 1}
    assert B.taken_batches(spark, path) == {"a", "b"}
    load(spark, path, [], THIRD, "c")
    assert files(spark, path) == after and B.taken_batches(spark, path) == {"a", "b", "c"}


def test_closed_versions_are_never_rewritten(spark, scratch):
    path = f"{scratch}/t"
    version(spark, path, [("a", 1), ("b", 1)], FIRST)
    version(spark, path, [("a", 2)], SECOND)
    closed = {f for f in files(spark, path) if "part=closed" in f}
    assert closed
    version(spark, path, [("a", 3), ("b", 1)], THIRD)
    version(spark, path, [("a", 3), ("b", 1)], THIRD)
    assert closed < files(spark, path)
    rows = sorted((r["id"], r["value"], r["scd_start_date"], r["is_current"]) for r in B.read_buckets(spark, path, VERSIONS).collect())
    assert rows == [("a", 1, FIRST, 0), ("a", 2, SECOND, 0), ("a", 3, THIRD, 1), ("b", 1, FIRST, 1)]


@pytest.mark.parametrize("moves", range(4))
def test_an_interrupted_load_is_finished_or_has_no_effect(spark, scratch, monkeypatch, moves):
    path = f"{scratch}/t"
    load(spark, path, [(f"k{i}", i) for i in range(50)], FIRST, "a")
    move, done = B.move, []

    def stopping(*args):
        if len(done) == moves:
            raise OSError("stopped")
        done.append(args)
        move(*args)

    monkeypatch.setattr(B, "move", stopping)
    with pytest.raises(OSError):
        load(spark, path, [(f"k{i}", -i) for i in range(50)], SECOND, "b")
    monkeypatch.setattr(B, "move", move)
    assert B.taken_batches(spark, path) == {"a", "b"}
    assert values(spark, path) == {f"k{i}": -i for i in range(50)}


def test_a_table_that_is_not_in_buckets_is_taken_over(spark, scratch):
    path = f"{scratch}/t"
    replace_table(spark.createDataFrame([("a", 1, FIRST), ("b", 1, FIRST)], PLAIN), path, ["_taken/old"])
    load(spark, path, [("a", 2)], SECOND, "new")
    assert values(spark, path) == {"a": 2, "b": 1} and B.taken_batches(spark, path) == {"old", "new"}


def test_a_load_shuffles_rows_only_to_bring_keys_together(spark, scratch, monkeypatch):
    written = []
    monkeypatch.setattr(B, "table_writer", lambda df: written.append(df) or table_writer(df))
    load(spark, f"{scratch}/t", [("a", 1), ("b", 1)], FIRST, "a")
    load(spark, f"{scratch}/t", [("a", 2)], SECOND, "b")
    version(spark, f"{scratch}/v", [("a", 1), ("b", 1)], FIRST)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in written]
    assert [plan.count("Exchange ") for plan in plans] == [1, 1, 1]
    assert all("Exchange hashpartitioning(id" in plan for plan in plans)
