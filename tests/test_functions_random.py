"""Cleansing functions against straightforward Python versions of their rules, on random text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from riskledger.functions import cleanse as C

TEXT = st.one_of(st.none(), st.text(alphabet="0123456789 -.+()xAbé/", max_size=18))


def phone_rule(s):
    if s is None or s.strip(" ") == "":
        return None
    digits = "".join(ch for ch in s if ch not in " -.+()")
    last10 = (" " * max(0, 10 - len(digits)) + digits)[-10:]
    return f"({last10[0:3].strip(' ')}) {last10[3:6].strip(' ')}-{last10[6:10].strip(' ')}"


def zip_rule(s):
    if s is None or s.strip(" ") == "":
        return None
    return s.replace("-", "").replace(" ", "")[:5]


def city_rule(s):
    if s is None:
        return None
    t = s.strip(" ")
    return t[:1].upper() + t[1:].lower()


def _spark_values(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn("v")).collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=50, max_size=50))
def test_text_rules_match_python(spark, values):
    assert _spark_values(spark, C.format_phone, values) == [phone_rule(v) for v in values]
    assert _spark_values(spark, C.normalize_zip, values) == [zip_rule(v) for v in values]
    assert _spark_values(spark, C.sentence_case, values) == [city_rule(v) for v in values]
