"""Column functions on hand-made dirty values (all values are made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskledger.functions import cleanse as C
from riskledger.schemas import CREDIT_SCORE_SENTINELS, RESERVE_SENTINELS, UNDERWRITING_SENTINELS


def apply(spark, fn, values, type_name="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_name}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_format_phone(spark):
    got = apply(spark, C.format_phone, ["+1-415-555.0134", "5551234", "415-555-0134 x12", "--", "  ", None, "(415) 555 0134"])
    assert got == ["(415) 555-0134", "() 555-1234", "(555) 013-4x12", "() -", None, None, "(415) 555-0134"]


def test_sentence_case(spark):
    assert apply(spark, C.sentence_case, ["  NEW YORK ", "", None, "élan"]) == ["New york", "", None, "Élan"]


def test_normalize_state_and_zip(spark):
    assert apply(spark, C.normalize_state, [" ca ", None]) == ["CA", None]
    assert apply(spark, C.normalize_zip, ["94105-1234", "501", " ", None, "941 05"]) == ["94105", "501", None, None, "94105"]


def test_parse_int_with_sentinels(spark):
    def parse(c):
        return C.parse_int(c, CREDIT_SCORE_SENTINELS)

    assert apply(spark, parse, ["720", "n/a", "null", " Unknown", " 700 ", "", None]) == [720, None, None, None, 700, None, None]


def test_parse_int_rejects_fractions(spark):
    with pytest.raises(Exception):
        apply(spark, lambda c: C.parse_int(c, CREDIT_SCORE_SENTINELS), ["720.5"])


def test_parse_truncated_int(spark):
    def parse(c):
        return C.parse_truncated_int(c, UNDERWRITING_SENTINELS)

    assert apply(spark, parse, ["72.9", "Unknown", " N/A ", "", "72"]) == [72, None, None, None, 72]
    with pytest.raises(Exception):
        apply(spark, parse, ["NULL"])


def test_parse_money(spark):
    def parse(c):
        return C.parse_money(c, RESERVE_SENTINELS)

    assert apply(spark, parse, ["1.005", "N/A", " ", "unknown", "12", "3.333"]) == [
        Decimal("1.01"), None, None, None, Decimal("12.00"), Decimal("3.33")
    ]
    with pytest.raises(Exception):
        apply(spark, parse, ["abc"])


def test_parse_money_on_error_null(spark):
    assert apply(spark, lambda c: C.parse_money(c, RESERVE_SENTINELS, "null"), ["abc", "2"]) == [None, Decimal("2.00")]


def test_parse_flag(spark):
    assert apply(spark, C.parse_flag, ["True", " true ", "TRUE", "1", None, "False"]) == [1, 1, 1, 0, 0, 0]


def test_parse_date(spark):
    assert apply(spark, C.parse_date, ["2024-03-05", " ", None]) == [dt.date(2024, 3, 5), None, None]
    with pytest.raises(Exception):
        apply(spark, C.parse_date, ["03/05/2024x"])


def test_lag_days_and_prefix(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 5), dt.date(2024, 3, 1)), (None, dt.date(2024, 3, 1))], "loss date, fnol date")
    assert [r[0] for r in df.select(C.lag_days("loss", "fnol")).collect()] == [-4, None]
    assert apply(spark, lambda c: C.flag_key_prefix(c, "POL9"), ["POL90001", "POL00001", None]) == ["Y", "N", "N"]


def test_tracked_changed_null_rules(spark):
    df = spark.createDataFrame(
        [(None, None, None, 0), (None, 100, None, None), (1, 1, "N", None)], "a int, b int, f1 string, f2 string"
    )
    plain = C.tracked_changed({"x": F.col("a")}, {"x": F.col("b")}, {"x": None})
    assert [r[0] for r in df.select(plain).collect()] == [False, True, False]
    as_n = C.tracked_changed({"x": F.col("f1")}, {"x": F.col("f2")}, {"x": "N"})
    assert [r[0] for r in df.select(as_n).collect()] == [True, False, False]


def test_strict_parsing_does_not_depend_on_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            apply(spark, C.parse_date, ["2024-02-30x"])
        with pytest.raises(Exception):
            apply(spark, lambda c: C.parse_money(c, RESERVE_SENTINELS), ["12,50"])
        assert apply(spark, lambda c: C.parse_money(c, RESERVE_SENTINELS, "null"), ["12,50"]) == [None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


@pytest.mark.parametrize("text", ["2024", "2024-1-5", "2024-01-05 junk", "2024-02-30"])
def test_parse_date_takes_only_iso_dates(spark, text):
    assert apply(spark, lambda c: C.parse_date(c, "null"), [text]) == [None]
    with pytest.raises(Exception, match="cannot parse"):
        apply(spark, C.parse_date, [text])
