"""Bronze and silver gates, the validation log, profiles and defect counts."""

from __future__ import annotations

import datetime as dt

from riskledger.plans import quality as Q

RUN_TS = dt.datetime(2025, 2, 1, 2, 0)


def test_validate_bronze_rules(spark):
    empty = spark.createDataFrame([], "coverage_id string")
    dups = spark.createDataFrame([("A1",), ("A1",)], "agent_id string")
    bad_policy = spark.createDataFrame([("P1", " "), ("P2", "C2")], "policy_id string, customer_id string")
    claims = spark.createDataFrame([("C1", " ")], "claim_id string, policy_id string")
    out = Q.validate_bronze({"coverage": empty, "agent": dups, "policy": bad_policy, "claims": claims})
    got = {r.table_name: (r.row_count, r.null_pk, r.duplicate_pk, r.check_status) for r in out.collect()}
    assert got == {
        "coverage": (0, 0, 0, "FAIL"),
        "agent": (2, 0, 1, "PASS"),
        "policy": (2, 0, 0, "FAIL"),
        "claims": (1, 0, 0, "PASS"),
    }


def test_check_source_constraints(spark):
    policies = spark.createDataFrame([("P1", None, "C1"), ("P1", "N2", "C" * 16)], "policy_id string, policy_number string, customer_id string")
    claims = spark.createDataFrame([("K1", "N", "P1")], "claim_id string, claim_number string, policy_id string")
    for c in ["agent_id", "coverage_id", "line_of_business", "policy_status", "payment_plan", "cancellation_reason", "risk_state"]:
        policies = policies.withColumn(c, policies.policy_id.substr(1, 1))
    for c in ["peril_type", "loss_description", "claim_status", "adjuster_id", "adjuster_notes", "subrogation_flag",
              "fraud_flag", "cat_event_name", "litigation_flag"]:
        claims = claims.withColumn(c, claims.claim_id.substr(1, 1))
    got = {(r.table_name, r.column_name, r.rule): r.violations for r in Q.check_source_constraints(policies, claims).collect()}
    assert got == {
        ("policies", "policy_id", "primary_key"): 1,
        ("policies", "policy_number", "not_null"): 1,
        ("policies", "customer_id", "width"): 1,
    }


def test_quarantine_lists_bad_columns(spark):
    # Deliberately corrupted values, made up for the test.
    df = spark.createDataFrame(
        [("C1", "2024-13-45", "N/A", "abc", None), ("C2", "2024-01-01", "12.5", "", " ")],
        "claim_id string, loss_date string, reserve_amount string, settlement_amount string, close_date string",
    )
    df = df.selectExpr("claim_id", "loss_date", "reserve_amount", "settlement_amount", "close_date", "cast(null as timestamp) as batch_ts")
    out = Q.quarantine_bad_rows(df, ["loss_date", "close_date"], ["reserve_amount", "settlement_amount"], ["N/A", "UNKNOWN", ""])
    assert [(r.claim_id, r.bad_columns) for r in out.collect()] == [("C1", "loss_date,settlement_amount")]


def test_load_can_skip_unparseable_rows(spark):
    from riskledger.plans import silver
    from riskledger.schemas import CLAIM_SOURCE_COLUMNS

    # Made-up claim rows; C2 carries a deliberately corrupted loss date.
    def row(cid, loss):
        values = {c: None for c in CLAIM_SOURCE_COLUMNS}
        values.update(claim_id=cid, claim_number="N", policy_id="P1", loss_date=loss, modified_date="2024-05-01")
        return tuple(values[c] for c in CLAIM_SOURCE_COLUMNS) + (None,)

    schema = ", ".join(f"{c} string" for c in CLAIM_SOURCE_COLUMNS) + ", batch_ts timestamp"
    raw = spark.createDataFrame([row("C1", "2024-04-01"), row("C2", "2024-04-31")], schema)
    import pytest

    with pytest.raises(Exception):
        silver.silver_claims(raw, dt.date(2025, 2, 1)).collect()
    loaded = silver.silver_claims(raw, dt.date(2025, 2, 1), skip_unparseable=True)
    assert [r.claim_id for r in loaded.collect()] == ["C1"]
