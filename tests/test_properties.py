"""Merge and load properties on the sf0.001 tables."""

from __future__ import annotations

import datetime as dt

from riskledger.plans import gold, silver
from riskledger.sources.raw import RawSources

RUN = dt.date(2025, 2, 1)
LATER = dt.date(2025, 3, 1)


def _bag(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_repeated_merges_change_nothing(spark, sf0001):
    raw = RawSources(spark, sf0001)
    policies, claims = silver.silver_policy(raw.policies(), RUN), silver.silver_claims(raw.claims(), RUN)
    empty_policy = gold.empty(spark, gold.DIM_POLICY)
    once = gold.dim_policy(empty_policy, policies, RUN).cache()
    assert _bag(gold.dim_policy(once, policies, LATER)) == _bag(once)
    fact = gold.fact_claims(gold.empty(spark, gold.FACT_CLAIMS), claims, policies, RUN).cache()
    assert _bag(gold.fact_claims(fact, claims, policies, LATER)) == _bag(fact)
    # Re-loading the same changes only restamps the rows it replaces.
    again = silver.silver_claims(raw.claims(), LATER, target=claims)
    assert _bag(again.drop("silver_load_date")) == _bag(claims.drop("silver_load_date"))


def test_results_ignore_partitioning(spark, sf0001):
    raw = RawSources(spark, sf0001)
    base = _bag(silver.silver_claims(raw.claims(), RUN))
    for n in (1, 3, 17):
        assert _bag(silver.silver_claims(raw.claims().repartition(n), RUN)) == base


def test_split_loads_equal_one_load(spark, sf0001):
    raw = RawSources(spark, sf0001)
    claims = raw.claims()
    cut = "batch_ts < timestamp'2022-01-01 00:00:00'"
    first = silver.silver_claims(claims.where(cut), RUN)
    both = silver.silver_claims(claims.where(f"not ({cut})"), RUN, target=first)
    assert _bag(both) == _bag(silver.silver_claims(claims, RUN))
