"""Restored gold histories and the log of incremental gold loads, on small made-up change rows."""

from __future__ import annotations

import datetime as dt

from riskledger.plans import gold_loads
from riskledger.schemas import CLAIM_SOURCE_COLUMNS, POLICY_SOURCE_COLUMNS

RUN_DATE = dt.date(2025, 2, 1)
END = dt.date(9999, 12, 31)


def D(day: int) -> dt.date:
    return dt.date(2024, 1, day)


def _rows(spark, columns, rows):
    schema = ", ".join(f"{c} string" for c in columns) + ", batch_ts timestamp"
    return spark.createDataFrame(
        [tuple(row.get(c) for c in columns) + (dt.datetime(2024, 1, day, 2),) for day, row in rows], schema
    )


def _policies(spark, *rows):
    return _rows(spark, POLICY_SOURCE_COLUMNS, [
        (landed, {"policy_id": key, "policy_status": status, "customer_id": customer, "modified_date": changed})
        for landed, key, status, customer, changed in rows
    ])


def _claims(spark, *rows):
    return _rows(spark, CLAIM_SOURCE_COLUMNS, [
        (landed, {"claim_id": key, "policy_id": policy, "claim_status": "Open", "reserve_amount": reserve, "modified_date": changed})
        for landed, key, policy, reserve, changed in rows
    ])


def test_late_rows_take_their_place_in_a_restored_history(spark):
    policies = _policies(
        spark,
        (3, "P", "Pending", "c1", "2024-01-02"), (9, "P", "Active", "c2", "2024-01-08"),
        (20, "P", "Lapsed", "c3", "2024-01-05"), (21, "P", "Lapsed", "c3", "2024-01-06"),
        (22, "P", "Active", "c4", " "), (22, " ", "Active", "c5", "2024-01-09"),
    )
    found = gold_loads.restored_policies(policies, RUN_DATE).select("policy_status", "scd_start_date", "scd_end_date", "is_current")
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == [
        ("Pending", D(2), D(5), 0), ("Lapsed", D(5), D(8), 0), ("Active", D(8), END, 1),
    ]

    # An unknown reserve counts as 0, so the third claim row opens no version.
    claims = _claims(
        spark, (2, "A", "P", "5", "2024-01-01"), (7, "A", "P", "0", "2024-01-06"), (8, "A", "P", None, "2024-01-07"), (8, "B", "Q", "1", "2024-01-07"),
    )
    found = gold_loads.restored_claims(claims, policies, RUN_DATE).select("claim_id", "scd_start_date", "scd_end_date", "customer_id")
    assert sorted(map(tuple, found.collect())) == [("A", D(1), D(6), "c1"), ("A", D(6), END, "c3"), ("B", D(7), END, None)]
