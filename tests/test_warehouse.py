"""Whole-warehouse runs: gates, logging, marks and rebuilds on one folder."""

from __future__ import annotations

import datetime as dt
from riskledger.plans.quality import validate_bronze
from riskledger.plans.warehouse import (
    Warehouse,
    land_sources,
    refresh_warehouse,
)
from riskledger.schemas import AGENT_SOURCE_COLUMNS, CLAIM_SOURCE_COLUMNS, COVERAGE_SOURCE, CUSTOMER_DOCUMENT, POLICY_SOURCE_COLUMNS
from riskledger.sources.raw import RawSources
from riskledger.sources.tables import table_exists

RUN_DATE = dt.date(2025, 2, 1)
RUN_TS = dt.datetime(2025, 2, 1, 2, 0)


FIRST, SECOND = dt.date(2024, 3, 1), dt.date(2024, 4, 1)


def _sources(spark, folder, policies, claims):
    """A source folder with invented policies and claims: (id, other id, status, change date, landing time)."""
    def table(columns, rows):
        schema = ", ".join(f"{c} string" for c in columns) + ", batch_ts timestamp"
        return spark.createDataFrame([(*[v.get(c) for c in columns], t) for v, t in rows], schema)

    policy_rows = [
        ({"policy_id": i, "policy_number": "N", "customer_id": c, "policy_status": s, "modified_date": d}, dt.datetime.fromisoformat(t))
        for i, c, s, d, t in policies
    ]
    claim_rows = [
        ({"claim_id": i, "claim_number": "N", "policy_id": p, "claim_status": s, "modified_date": d}, dt.datetime.fromisoformat(t))
        for i, p, s, d, t in claims
    ]
    table(POLICY_SOURCE_COLUMNS, policy_rows).write.parquet(f"{folder}/policies.parquet")
    table(CLAIM_SOURCE_COLUMNS, claim_rows).write.parquet(f"{folder}/claims.parquet")
    agent = {c: "x" for c in AGENT_SOURCE_COLUMNS} | dict.fromkeys(
        ["hire_date", "termination_date", "created_date", "modified_date", "ytd_policies_written", "ytd_premium_written"]
    )
    spark.createDataFrame([tuple(agent.values())], ", ".join(f"{c} string" for c in agent)).write.parquet(f"{folder}/agents.parquet")
    spark.createDataFrame([("C",) + (None,) * (len(COVERAGE_SOURCE) - 1)], COVERAGE_SOURCE).write.parquet(f"{folder}/coverages.parquet")
    document = ("C1",) + (None,) * (len(CUSTOMER_DOCUMENT) - 2) + ((None, None, "2024-01-05"),)
    spark.createDataFrame([document], CUSTOMER_DOCUMENT).write.parquet(f"{folder}/customer_docs.parquet")
    return RawSources(spark, folder)


def _run(wh, raw, day):
    return dict(map(tuple, refresh_warehouse(wh, land_sources(wh, raw, day), day, f"run-{day}", RUN_TS).collect()))


def test_landing_again_keeps_what_the_marks_have_passed(spark, scratch):
    raw = _sources(spark, f"{scratch}/raw", [("P1", "C1", "Active", "2024-01-10", "2024-01-11 02:00")], [])
    wh = Warehouse(spark, f"{scratch}/wh")
    assert land_sources(wh, raw, FIRST).policies().count() == 1
    assert land_sources(wh, raw, FIRST).policies().count() == 1
    assert land_sources(wh, raw, SECOND).policies().count() == 0
