"""Gold merges and headline figures on hand-made rows (all values made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from riskledger.plans import gold, reports
from riskledger.runtime import OPEN_END
from riskledger.schemas import FACT_CLAIMS, SILVER_CLAIMS, SILVER_POLICY

D = dt.date
RUN = D(2025, 2, 1)


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def test_fact_claims_versions_and_enrichment(spark):
    day0 = D(2025, 1, 1)
    stored = spark.createDataFrame([
        _row(FACT_CLAIMS, claim_id="C1", policy_id="P1", customer_id="U1", claim_status="Open", reserve_amount=None,
             scd_start_date=day0, scd_end_date=OPEN_END, is_current=1, gold_load_date=day0),
        _row(FACT_CLAIMS, claim_id="C2", policy_id="P1", customer_id="U1", claim_status="Closed",
             reserve_amount=Decimal("10.00"), scd_start_date=day0, scd_end_date=OPEN_END, is_current=1, gold_load_date=day0),
    ], FACT_CLAIMS)
    claims = spark.createDataFrame([
        _row(SILVER_CLAIMS, claim_id="C1", policy_id="P1", claim_status="Open", reserve_amount=Decimal("0.00"), fraud_flag=None),
        _row(SILVER_CLAIMS, claim_id="C2", policy_id="P1", claim_status="Reopened", reserve_amount=Decimal("10.00")),
        _row(SILVER_CLAIMS, claim_id="C3", policy_id="P404", claim_status="Open"),
    ], SILVER_CLAIMS)
    policies = spark.createDataFrame([_row(SILVER_POLICY, policy_id="P1", customer_id="U2", agent_id="A1", coverage_id="V1")],
                                     SILVER_POLICY)
    out = {(r.claim_id, r.is_current): r for r in gold.fact_claims(stored, claims, policies, RUN).collect()}
    # NULL reserve read as 0: no new version, stored values (customer U1) kept.
    assert ("C1", 0) not in out and out[("C1", 1)].customer_id == "U1" and out[("C1", 1)].scd_start_date == day0
    # Closed to Reopened: old version closed on the run date, new one opened with the policy's current keys.
    assert out[("C2", 0)].scd_end_date == RUN and out[("C2", 1)].claim_status == "Reopened"
    assert out[("C2", 1)].customer_id == "U2" and out[("C2", 1)].agent_id == "A1"
    # Unknown policy: kept, with NULL dimension keys.
    assert out[("C3", 1)].customer_id is None and out[("C3", 1)].scd_start_date == RUN


def test_executive_kpis_example(spark):
    policies = spark.createDataFrame([_row(SILVER_POLICY, policy_id="P1", annual_premium=Decimal("100.00"))], SILVER_POLICY)
    claims = spark.createDataFrame([
        _row(SILVER_CLAIMS, claim_id="C1", policy_id="P1", claim_status="Closed", settlement_amount=Decimal("30.00"),
             fnol_date=D(2024, 1, 1), close_date=D(2024, 1, 11)),
        _row(SILVER_CLAIMS, claim_id="C2", policy_id="P1", claim_status="Open", settlement_amount=Decimal("30.00")),
    ], SILVER_CLAIMS)
    r = reports.executive_kpis(policies, claims).first()
    assert (r.total_premium, r.total_policies, r.total_claims, r.open_claims) == (Decimal("100.00"), 1, 2, 1)
    assert abs(r.loss_ratio - 0.6) < 1e-12 and r.avg_settlement_days == 10.0
    no_premium = spark.createDataFrame([_row(SILVER_POLICY, policy_id="P1")], SILVER_POLICY)
    assert reports.executive_kpis(no_premium, claims).first().loss_ratio is None
