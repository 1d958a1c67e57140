"""Cover, reserves and yearly loss risk on small invented rows, against hand-computed or simulated results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from riskledger.plans import exposure, risk
from riskledger.runtime import OPEN_END

D = dt.date


def test_claims_outside_cover(spark):
    policies = spark.createDataFrame(
        [("P1", D(2020, 1, 1), D(2021, 1, 1), None), ("P2", D(2020, 1, 1), D(2021, 1, 1), D(2020, 6, 1)),
         ("P3", None, None, D(2020, 6, 1)), ("P4", None, None, None), ("P5", D(2020, 1, 1), D(2021, 1, 1), D(2021, 1, 1))],
        "policy_id string, effective_date date, expiration_date date, cancellation_date date",
    )
    losses = [
        ("P1", D(2019, 12, 31)), ("P1", D(2020, 1, 1)), ("P1", D(2020, 12, 31)), ("P1", D(2021, 1, 1)), ("P2", D(2020, 6, 1)), ("P2", D(2020, 5, 31)),
        ("P3", D(2022, 1, 1)), ("P4", D(2022, 1, 1)), ("P5", D(2021, 1, 1)), ("P1", None), ("P9", D(2020, 1, 1)), (None, D(2020, 1, 1)),
    ]
    claims = spark.createDataFrame(
        [(f"C{i}", p, "Open", d, None) for i, (p, d) in enumerate(losses)],
        "claim_id string, policy_id string, claim_status string, loss_date date, settlement_amount decimal(15,2)",
    )
    found = {r.claim_id: (r.reason, r.cover_end) for r in exposure.claims_outside_cover(claims, policies).collect()}
    assert found == {
        "C0": ("not started", D(2021, 1, 1)), "C3": ("expired", D(2021, 1, 1)), "C4": ("cancelled", D(2020, 6, 1)),
        "C6": ("cancelled", D(2020, 6, 1)), "C8": ("expired", D(2021, 1, 1)),
    }


def test_reserve_runoff(spark):
    versions = spark.createDataFrame(
        [("A", D(2019, 5, 1), D(2020, 12, 31), 0, "Open", D(2019, 4, 1), Decimal(100), None),
         ("A", D(2020, 12, 31), D(2021, 3, 1), 0, "Reopened", D(2019, 4, 1), Decimal(60), Decimal(70)),
         ("A", D(2021, 3, 1), OPEN_END, 1, "Closed", D(2019, 4, 1), Decimal(5), Decimal(90)),
         ("B", D(2020, 2, 1), OPEN_END, 1, "Pending", None, None, Decimal(10)),
         ("C", D(2019, 1, 1), OPEN_END, 1, None, D(2019, 1, 1), Decimal(7), None)],
        "claim_id string, scd_start_date date, scd_end_date date, is_current int, claim_status string, loss_date date, "
        "reserve_amount decimal(15,2), settlement_amount decimal(15,2)",
    )
    found = {(r[0].year, r[1]): tuple(map(int, r[2:])) for r in exposure.reserve_runoff(versions, 2019, 2021).collect()}
    assert found == {
        (2019, 2019): (1, 100, 90, 0, -10), (2020, 2019): (1, 60, 20, 0, -40), (2020, None): (1, 0, 0, 0, 0), (2021, None): (1, 0, 0, 0, 0),
    }


@pytest.mark.parametrize("copies", [1, 400])
def test_yearly_loss_risk_matches_simulated_years(spark, copies):
    """Also where one line has many claims, and with repeated amounts."""
    rng = np.random.default_rng(4)
    amounts = np.round(np.append(rng.lognormal(8, 1.5, 60), [500.0, 500.0, 200_000.0]), 2)
    claims = spark.createDataFrame(
        [(f"P{i % 3}", D(2019 + i % 6, 3, 1), Decimal(str(a))) for i, a in enumerate(amounts)] + [("P0", D(2018, 1, 1), Decimal(9)), ("P0", D(2020, 1, 1), Decimal(0))],
        "policy_id string, loss_date date, settlement_amount decimal(15,2)",
    )
    claims = claims.selectExpr("*", f"explode(sequence(1, {copies})) AS copy")
    policies = spark.createDataFrame([("P0", "Auto"), ("P1", None)], "policy_id string, line_of_business string")
    found = {r.line_of_business: r for r in risk.yearly_loss_risk(claims, policies).collect()}
    assert set(found) == {"Auto", "All lines"}
    for name, held in (("Auto", amounts[::3]), ("All lines", amounts)):
        row, rate = found[name], len(held) * copies / 6
        assert row.claims_per_year == pytest.approx(rate) and row.mean_loss == pytest.approx(held.sum() * copies / 6)
        # A year's number of losses of each amount is Poisson distributed by itself.
        years = rng.poisson(copies / 6, (200_000, len(held))) @ held
        for loss, low, high in ((row.loss_1_in_10, 0.11, 0.09), (row.loss_1_in_200, 0.006, 0.004)):
            assert np.quantile(years, 1 - low) <= loss <= np.quantile(years, 1 - high)


def test_empty_tables(spark):
    claims = spark.createDataFrame([], "policy_id string, loss_date date, settlement_amount decimal(15,2)")
    policies = spark.createDataFrame([], "policy_id string, line_of_business string")
    assert risk.yearly_loss_risk(claims, policies).collect() == []
