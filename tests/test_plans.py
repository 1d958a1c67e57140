"""Physical plans: no Python evaluation, no wide sorts before a shuffle, pushed filters, few shuffles."""

from __future__ import annotations

import datetime as dt

from riskledger.plans import replay, reports, silver
from riskledger.sources.raw import RawSources

RUN_DATE = dt.date(2025, 2, 1)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_plan_is_one_shuffle_with_partial_top1(spark, sf0001):
    plan = _plan(silver.silver_claims(RawSources(spark, sf0001).claims(), RUN_DATE))
    assert not any(n in plan for n in PYTHON_NODES)
    assert plan.count("Exchange hashpartitioning") == 1
    # One top-1 pass, after the shuffle: before it, each scan task would sort its whole share of the input.
    above, below = plan.split("Exchange hashpartitioning")
    assert "WindowGroupLimit" in above and "WindowGroupLimit" not in below and "Sort" not in below
    assert "PushedFilters: [IsNotNull(claim_id)]" in plan


def test_reports_aggregate_claims_before_joining_policies(spark, sf0001):
    raw = RawSources(spark, sf0001)
    policies, claims = silver.silver_policy(raw.policies(), RUN_DATE), silver.silver_claims(raw.claims(), RUN_DATE)
    plan = _plan(reports.loss_ratio_by("line_of_business", policies, claims))
    assert not any(n in plan for n in PYTHON_NODES)
    assert "partial_count" in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_history_replay_has_no_python_and_no_nested_loops(spark, sf0001):
    raw = RawSources(spark, sf0001)
    plan = _plan(replay.fact_claims_history(raw.claims(), raw.policies()))
    assert not any(n in plan for n in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_claims_are_sorted_after_the_shuffle_not_per_scan_task(spark, sf0001):
    raw = RawSources(spark, sf0001)
    for df in (silver.silver_claims(raw.claims(), RUN_DATE), replay.silver_claims_daily(raw.claims()), replay.claim_versions(raw.claims())):
        before_shuffle = _plan(df).split("Exchange hashpartitioning(claim_id", 1)[1]
        assert "WindowGroupLimit" not in before_shuffle
        assert "Exchange hashpartitioning(claim_id" not in before_shuffle
