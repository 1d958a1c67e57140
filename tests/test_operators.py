"""Generic operators on small hand-made tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskledger.operators.dedup import latest_per_key, newest_first
from riskledger.operators.history import load_marks_by_day, loaded_rows, snapshot_as_of, versions_from_states
from riskledger.operators.merge import scd1_merge, scd2_merge, upsert_latest
from riskledger.operators.quality import profile_table
from riskledger.runtime import OPEN_END

D = dt.date
RUN = D(2025, 2, 1)
HIST = "k string, v int, note string, scd_start_date date, scd_end_date date, is_current int, gold_load_date date"


def test_latest_per_key_full_tie_break(spark):
    df = spark.createDataFrame(
        [("a", D(2024, 1, 1), "x"), ("a", D(2024, 1, 2), "b"), ("a", D(2024, 1, 2), "c"), ("b", None, "z"), ("b", D(2020, 1, 1), "y")],
        "k string, d date, raw string",
    )
    got = {r.k: r.raw for r in latest_per_key(df, ["k"], newest_first("d", "raw")).collect()}
    assert got == {"a": "c", "b": "y"}


def test_upsert_latest_incoming_wins_ties_only(spark):
    target = spark.createDataFrame([("old", D(2024, 1, 5), 1), ("same", D(2024, 1, 5), 1), ("new", D(2024, 1, 5), 1), ("keep", D(2024, 1, 5), 1)],
                                   "k string, d date, src int")
    incoming = spark.createDataFrame([("old", D(2024, 1, 4), 2), ("same", D(2024, 1, 5), 2), ("new", D(2024, 1, 6), 2)], "k string, d date, src int")
    got = {r.k: r.src for r in upsert_latest(target, incoming, ["k"], "d").collect()}
    assert got == {"old": 1, "same": 2, "new": 2, "keep": 1}


def test_scd1_merge_drops_null_keys_and_keeps_target_only(spark):
    target = spark.createDataFrame([("a", D(2024, 1, 1), "t", D(2024, 1, 1)), ("z", D(2024, 1, 1), "t", D(2024, 1, 1))],
                                   "k string, modified_date date, v string, gold_load_date date")
    source = spark.createDataFrame([("a", D(2024, 2, 1), "s"), (None, D(2024, 2, 1), "s")], "k string, modified_date date, v string")
    got = {r.k: (r.v, r.gold_load_date) for r in scd1_merge(target, source, ["k"], "modified_date", RUN).collect()}
    assert got == {"a": ("s", RUN), "z": ("t", D(2024, 1, 1))}


def _history(spark):
    return spark.createDataFrame(
        [
            ("p", 100, "n0", D(2024, 1, 1), OPEN_END, 1, D(2024, 1, 1)),
            ("d", 100, "n0", D(2024, 1, 1), OPEN_END, 1, D(2024, 1, 1)),
            ("nn", None, "n0", D(2024, 1, 1), OPEN_END, 1, D(2024, 1, 1)),
            ("n1", None, "n0", D(2024, 1, 1), OPEN_END, 1, D(2024, 1, 1)),
            ("gone", 5, "n0", D(2024, 1, 1), OPEN_END, 1, D(2024, 1, 1)),
            ("p", 90, "old", D(2023, 1, 1), D(2024, 1, 1), 0, D(2023, 1, 1)),
        ],
        HIST,
    )


def test_scd2_merge_versions(spark):
    source = spark.createDataFrame(
        [("p", 120, "n1"), ("d", 100, "deductible only"), ("nn", None, "n1"), ("n1", 100, "n1"), ("fresh", 1, "n1")],
        "k string, v int, note string",
    )
    out = scd2_merge(_history(spark), source, ["k"], {"v": None}, RUN)
    got = sorted(((r.k, r.v, r.note, r.scd_start_date, r.scd_end_date, r.is_current) for r in out.collect()), key=str)
    assert got == sorted([
        ("p", 90, "old", D(2023, 1, 1), D(2024, 1, 1), 0),
        ("p", 100, "n0", D(2024, 1, 1), RUN, 0),
        ("p", 120, "n1", RUN, OPEN_END, 1),
        ("d", 100, "n0", D(2024, 1, 1), OPEN_END, 1),
        ("nn", None, "n0", D(2024, 1, 1), OPEN_END, 1),
        ("n1", None, "n0", D(2024, 1, 1), RUN, 0),
        ("n1", 100, "n1", RUN, OPEN_END, 1),
        ("gone", 5, "n0", D(2024, 1, 1), OPEN_END, 1),
        ("fresh", 1, "n1", RUN, OPEN_END, 1),
    ], key=str)


def test_scd2_merge_drop_missing(spark):
    source = spark.createDataFrame([("p", 100, "n0")], "k string, v int, note string")
    out = scd2_merge(_history(spark), source, ["k"], {"v": None}, RUN, on_missing="drop")
    assert {r.k for r in out.where("is_current = 1").collect()} == {"p"}


def test_scd2_merge_null_as_default(spark):
    target = spark.createDataFrame([("c", None, "x", D(2024, 1, 1), OPEN_END, 1, D(2024, 1, 1))], HIST)
    source = spark.createDataFrame([("c", 0, "y")], "k string, v int, note string")
    out = scd2_merge(target, source, ["k"], {"v": 0}, RUN)
    assert out.count() == 1 and out.first().note == "x"


def test_strict_marks_by_landing_day(spark):
    df = spark.createDataFrame(
        [(D(2024, 1, 1), D(2023, 12, 30)), (D(2024, 1, 2), D(2023, 12, 30)), (D(2024, 1, 2), D(2023, 12, 31)),
         (D(2024, 1, 3), D(2023, 12, 31)), (D(2024, 1, 3), None), (D(2024, 1, 3), D(2024, 1, 2))],
        "day date, md date",
    )
    marks = {r.day: r.mark_date for r in load_marks_by_day(df, "day", "md").collect()}
    assert marks == {D(2024, 1, 1): D(1900, 1, 1), D(2024, 1, 2): D(2023, 12, 30), D(2024, 1, 3): D(2023, 12, 31)}
    kept = sorted((r.day, r.md) for r in loaded_rows(df, "day", "md").collect())
    assert kept == [(D(2024, 1, 1), D(2023, 12, 30)), (D(2024, 1, 2), D(2023, 12, 31)), (D(2024, 1, 3), D(2024, 1, 2))]


def test_versions_from_states_and_snapshot(spark):
    states = spark.createDataFrame(
        [("a", D(2024, 1, 1), 1, "x"), ("a", D(2024, 1, 5), 1, "y"), ("a", D(2024, 1, 9), 2, "z"), ("b", D(2024, 1, 2), None, "q")],
        "k string, day date, v int, other string",
    )
    versions = versions_from_states(states, ["k"], "day", {"v": None})
    got = sorted((r.k, r.scd_start_date, r.scd_end_date, r.is_current, r.other) for r in versions.collect())
    assert got == [
        ("a", D(2024, 1, 1), D(2024, 1, 9), 0, "x"),
        ("a", D(2024, 1, 9), OPEN_END, 1, "z"),
        ("b", D(2024, 1, 2), OPEN_END, 1, "q"),
    ]
    on_change_day = snapshot_as_of(versions, D(2024, 1, 9)).collect()
    assert sorted((r.k, r.other) for r in on_change_day) == [("a", "z"), ("b", "q")]
    assert snapshot_as_of(versions, D(2023, 12, 31)).count() == 0


def test_profile_table_counts(spark):
    df = spark.createDataFrame([("A", "x"), ("A", None), (None, " "), ("  ", "y")], "k string, c string")
    r = profile_table(df, "k").first()
    assert (r.row_count, r.null_pk, r.duplicate_pk, r.null_c, r.null_k) == (4, 2, 2, 2, 2)
    empty = profile_table(df.where(F.lit(False)), "k").first()
    assert (empty.row_count, empty.null_pk, empty.duplicate_pk) == (0, 0, 0)


def test_projection_helpers(spark):
    from pyspark.sql import types as T

    from riskledger.operators.projection import conform_schema, drop_blank_keys, filter_after_mark, flatten_paths

    df = spark.createDataFrame([("abcdef", "1", D(2024, 1, 2)), ("  ", "2", D(2024, 1, 1)), (None, "3", None)],
                               "k string, n string, d date")
    assert [r.k for r in drop_blank_keys(df, ["k"]).collect()] == ["abcdef"]
    assert [r.n for r in filter_after_mark(df, "d", D(2024, 1, 1)).collect()] == ["1"]
    assert [r.n for r in filter_after_mark(df, "d", D(2024, 1, 1), inclusive=True).collect()] == ["1", "2"]
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.IntegerType()),
                           T.StructField("extra", T.DateType())])
    conformed = conform_schema(df, schema, {"k": 3})
    assert conformed.schema == schema and conformed.first() == ("abc", 1, None)
    nested = spark.createDataFrame([(("x", None),), (None,)], "a struct<b:string,c:string>")
    assert [tuple(r) for r in flatten_paths(nested, [("a.b", "ab"), ("a.c", "ac")]).collect()] == [("x", None), (None, None)]


def test_scd2_merge_into_an_empty_table_opens_every_version_without_a_join(spark):
    target = _history(spark).limit(0)
    source = spark.createDataFrame([("a", 1, "n"), ("b", None, None)], "k string, v int, note string")
    out = scd2_merge(target, source, ["k"], {"v": None}, RUN)
    assert out.columns == target.columns
    assert {(r.k, r.v, r.scd_start_date, r.is_current) for r in out.collect()} == {(r.k, r.v, RUN, 1) for r in source.collect()}
    assert "Join" not in out._jdf.queryExecution().executedPlan().toString()
