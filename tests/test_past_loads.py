"""Jobs on agents, customers and cover over time, on small invented rows with hand-computed results."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from riskledger.plans import agents, exposure, repair, replay, star
from riskledger.plans import silver as S
from riskledger.runtime import OPEN_END
from riskledger.schemas import AGENT_SOURCE_COLUMNS, CLAIM_SOURCE_COLUMNS, CUSTOMER_DOCUMENT, SILVER_CLAIMS
from riskledger.sources import files
from riskledger.streaming.silver_stream import upsert_into_silver

D = dt.date


def text_rows(spark, columns, rows):
    """All-text rows with a landing time; ``rows`` holds (time, values by column)."""
    schema = ", ".join(f"{c} string" for c in columns) + ", batch_ts timestamp"
    return spark.createDataFrame([(*[v.get(c) for c in columns], dt.datetime.fromisoformat(t)) for t, v in rows], schema)


def snapshots(spark):
    rows = []
    for time, held in [
        ("2019-01-02 02:00", {"A1": "North", "A2": "North"}),
        ("2019-06-30 01:00", {"A1": "ignored"}),
        ("2019-06-30 02:00", {"A1": "North"}),
        ("2020-12-31 02:00", {"A1": "South", "A2": "North", " ": "North"}),
        ("2021-12-22 02:00", {"A2": "North"}),
    ]:
        for agent, agency in held.items():
            rows.append((time, {"agent_id": agent, "agency_name": agency, "is_active": "True", "modified_date": "2019-01-01"}))
    return text_rows(spark, AGENT_SOURCE_COLUMNS, rows + rows[:1])


def test_agent_history_has_gaps_and_changes(spark):
    got = sorted((r.agent_id, r.agency_name, r.valid_from, r.valid_to, r.is_current) for r in agents.agent_history(snapshots(spark)).collect())
    assert got == [
        ("A1", "North", D(2019, 1, 2), D(2020, 12, 31), 0),
        ("A1", "South", D(2020, 12, 31), D(2021, 12, 22), 0),
        ("A2", "North", D(2019, 1, 2), D(2019, 6, 30), 0),
        ("A2", "North", D(2020, 12, 31), OPEN_END, 1),
    ]


def test_agent_retention(spark):
    got = {r.year_end.year: tuple(r)[1:] for r in agents.agent_retention(snapshots(spark), 2019, 2022).collect()}
    assert got == {
        2019: (1, 0, 1, 0, None), 2020: (2, 1, 1, 0, 1.0), 2021: (1, 1, 0, 1, 0.5), 2022: (1, 1, 0, 0, 1.0),
    }


def test_claims_over_the_limit_of_the_day(spark):
    versions = spark.createDataFrame(
        [("P1", D(2020, 1, 1), D(2021, 1, 1), Decimal(100)), ("P1", D(2021, 1, 1), OPEN_END, Decimal(500)),
         ("P2", D(2020, 1, 1), OPEN_END, None)],
        "policy_id string, scd_start_date date, scd_end_date date, coverage_limit decimal(15,2)",
    )
    claims = spark.createDataFrame(
        [("before", "P1", D(2019, 5, 1), Decimal(150)), ("within", "P1", D(2020, 12, 31), Decimal(100)),
         ("raised", "P1", D(2021, 1, 1), Decimal(400)), ("over", "P1", D(2022, 1, 1), Decimal(501)),
         ("no limit", "P2", D(2022, 1, 1), Decimal(900)), ("no date", "P1", None, Decimal(900)), ("no policy", None, D(2022, 1, 1), Decimal(900))],
        "claim_id string, policy_id string, loss_date date, settlement_amount decimal(15,2)",
    )
    got = {r.claim_id: (r.policy_version_start, r.excess_amount) for r in exposure.claims_over_limit(claims, versions).collect()}
    assert got == {"before": (D(2020, 1, 1), Decimal(50)), "over": (D(2021, 1, 1), Decimal(1))}


def test_premium_is_earned_by_the_day(spark):
    policies = spark.createDataFrame(
        [("P1", "Auto", Decimal(365), D(2020, 3, 30), D(2021, 3, 30), D(2020, 4, 3)), ("P2", None, None, D(2020, 1, 1), D(2021, 1, 1), None)],
        "policy_id string, line_of_business string, annual_premium decimal(15,2), effective_date date, expiration_date date, cancellation_date date",
    )
    claims = spark.createDataFrame(
        [("P1", D(2020, 4, 1), Decimal(6)), ("P1", D(2020, 6, 1), None), ("P2", D(2020, 2, 1), Decimal(5)), ("P9", D(2020, 2, 1), Decimal(5))],
        "policy_id string, loss_date date, settlement_amount decimal(15,2)",
    )
    got = {(r.quarter_start, r.line_of_business): tuple(r)[2:] for r in exposure.earned_loss_ratio_by_quarter(policies, claims).collect()}
    assert got == {
        (D(2020, 1, 1), "Auto"): (2.0, 0, Decimal(0), 0.0),
        (D(2020, 4, 1), "Auto"): (2.0, 2, Decimal(6), 3.0),
        (D(2020, 1, 1), None): (0.0, 1, Decimal(5), None),
    }


def test_reserves_by_line_use_their_own_factors(spark):
    fact = spark.createDataFrame(
        [(policy, None, Decimal(paid), D(year, 1, 5), D(start, 2, 1), D(end, 2, 1))
         for policy, year, start, end, paid in [
             ("P1", 2022, 2022, 2023, 100), ("P1", 2022, 2023, 2025, 300), ("P1", 2023, 2023, 2025, 50), ("P9", 2023, 2023, 2025, 70)]],
        "policy_id string, reserve_amount decimal(15,2), settlement_amount decimal(15,2), loss_date date, scd_start_date date, scd_end_date date",
    )
    policies = spark.createDataFrame([("P1", "Auto", 0), ("P1", "Home", 1)], "policy_id string, line_of_business string, is_current int")
    got = {(r.line_of_business, r.accident_year): tuple(r)[2:] for r in exposure.claims_ibnr_by_line(fact, policies, 2022, 2023).collect()}
    assert got == {
        ("Home", 2022): (2, 300.0, 1.0, 300.0, 0.0), ("Home", 2023): (1, 50.0, 3.0, 150.0, 100.0), (None, 2023): (1, 70.0, 1.0, 70.0, 0.0),
    }


def test_repair_lists_and_replaces_outdated_rows(spark):
    schema = "k string, a string, b string, modified_date date, silver_load_date date"
    day, run = D(2020, 1, 2), D(2025, 2, 1)
    daily = spark.createDataFrame([("same", "x", None, day, day), ("old", "x", "y", day, day)], schema)
    right = spark.createDataFrame([("same", "x", None, day, run), ("old", "z", None, D(2020, 3, 1), run), ("new", "n", "n", day, run)], schema)
    compared = repair.compare_with_right(daily, right, "k")
    assert sorted(map(tuple, repair.outdated_rows(compared, "k", "t").collect())) == [
        ("t", "new", None, day, None), ("t", "old", day, D(2020, 3, 1), "a,b,modified_date")]
    repaired = repair.repaired_table(compared, run)
    assert {r.k: (r.a, r.silver_load_date) for r in repaired.collect()} == {"same": ("x", day), "old": ("z", run), "new": ("n", run)}
    assert repair.outdated_rows(repair.compare_with_right(repaired, right, "k"), "k", "t").count() == 0


def test_customer_load_log(spark):
    rows = []
    for time, customer, modified in [
        ("2020-01-02 02:00", "C1", "2020-01-01"), ("2020-01-02 02:00", " ", "2020-01-01"), ("2020-01-05 02:00", "C1", "2020-01-04"),
        ("2020-01-05 02:00", "C2", "2020-01-01"), ("2020-01-05 02:00", "C3", "2020-01-03"), ("2020-01-06 02:00", "C4", " "),
    ]:
        doc = {f.name: None for f in CUSTOMER_DOCUMENT.fields} | {"id": customer, "meta": {"modifiedDate": modified}}
        rows.append((*doc.values(), dt.datetime.fromisoformat(time)))
    batches = spark.createDataFrame(rows, type(CUSTOMER_DOCUMENT)(list(CUSTOMER_DOCUMENT.fields)).add("batch_ts", "timestamp"))
    assert sorted(map(tuple, repair.customer_load_log(batches).collect())) == [
        (D(2020, 1, 2), 2, 1, 1, 0, D(2020, 1, 1)), (D(2020, 1, 5), 3, 1, 1, 1, D(2020, 1, 4)), (D(2020, 1, 6), 1, 1, 0, 0, D(2020, 1, 4))]
    final = {r.customer_id: (r.modified_date, r.silver_load_date) for r in repair.replayed_customers(batches).collect()}
    assert final == {"C1": (D(2020, 1, 4), D(2020, 1, 6)), "C3": (D(2020, 1, 3), D(2020, 1, 6))}


def test_surrogate_keys_are_unique_and_stable(spark):
    rows = spark.range(2000).selectExpr("concat('K', id) as k", "id % 7 as v")
    first = {r.k: r.key for r in star.with_surrogate_key(rows, ["k"], "key").collect()}
    assert sorted(first.values()) == list(range(1, 2001))
    assert first == {r.k: r.key for r in star.with_surrogate_key(rows.repartition(5, "v"), ["k"], "key").collect()}


def test_landed_text_keeps_line_breaks(spark, scratch):
    # Invented values with every character that the landed form treats specially.
    values = ["one\ntwo", "a\r\nb", "back\\slash \\n \\s", "\\N", 'quote " , comma', "", None, " padded "]
    files.land_csv_snapshot(spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "i string, v string"), scratch + "/t")
    got = {int(r.i): r.v for r in files.scan_csv_raw(spark, scratch + "/t", ["i", "v"]).collect()}
    assert [got[i] for i in range(len(values))] == values


def test_stream_result_does_not_depend_on_file_order(spark):
    claim = {"claim_id": "C1", "policy_id": "P1", "modified_date": "2020-01-01"}
    older = text_rows(spark, CLAIM_SOURCE_COLUMNS, [("2020-01-02 02:00", claim | {"claim_status": "Open"})])
    newer = text_rows(spark, CLAIM_SOURCE_COLUMNS, [("2020-01-03 02:00", claim | {"claim_status": "Closed"})])
    want = [tuple(r) for r in S.silver_claims(older.union(newer), D(2025, 2, 1)).collect()]
    for order in ([older, newer], [newer, older], [older.union(newer)]):
        path = tempfile.mkdtemp(prefix="run-") + "/silver"
        apply = upsert_into_silver("claims", path, D(2025, 2, 1))
        for i, batch in enumerate(order):
            apply(batch, i)
        assert [tuple(r) for r in spark.read.parquet(path).collect()] == want


def test_one_pass_finds_the_daily_and_the_right_claims(spark):
    # Made up for this test: B's last change and all of C land after newer changes of other claims.
    landed = [
        ("2024-01-02T02:00", "A", "2024-01-01", "Open"), ("2024-01-02T02:00", "B", "2024-01-01", "Open"),
        ("2024-01-05T02:00", "A", "2024-01-04", "Closed"), ("2024-01-06T02:00", "B", "2024-01-03", "Closed"),
        ("2024-01-06T02:00", "C", "2024-01-02", "Open"), ("2024-01-07T02:00", "D", "2024-01-06", "Open"),
    ]
    claims = text_rows(spark, CLAIM_SOURCE_COLUMNS, [
        (time, {"claim_id": claim, "policy_id": "P", "modified_date": changed, "claim_status": status}) for time, claim, changed, status in landed])
    columns = [c for c in SILVER_CLAIMS.fieldNames() if c != "silver_load_date"]
    cleaned = S.prepare_claims(claims, D(2025, 2, 1))
    compared = repair.compare_loads(replay.flagged_rows(cleaned), "claim_id", S.claim_order(), columns).cache()
    pairs = [
        (repair.daily_table(compared, columns), replay.silver_claims_daily(claims)),
        (compared.select(*columns), S.silver_claims(claims, D(2025, 2, 1)).select(*columns)),
    ]
    for got, expected in pairs:
        assert expected.count() > 0
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert sorted((r.record_id, r.changed_columns) for r in repair.outdated_rows(compared, "claim_id", "t").collect()) == [
        ("B", "claim_status,modified_date"), ("C", None)]


def test_raw_text_beyond_the_stored_width_decides_between_equal_changes(spark):
    # Made up for this test: two changes of one claim that landed together.
    row = dict.fromkeys(CLAIM_SOURCE_COLUMNS, None) | {"claim_id": "C1", "policy_id": "P1", "modified_date": "2024-01-02"}
    landed = [
        row | {"loss_description": "x" * 200 + "b", "claim_status": "Closed"},
        row | {"loss_description": "x" * 200 + "a", "claim_status": "Open"},
    ]
    schema = ", ".join(f"{c} string" for c in CLAIM_SOURCE_COLUMNS)
    df = spark.createDataFrame([tuple(r[c] for c in CLAIM_SOURCE_COLUMNS) for r in landed], schema)
    assert [r.claim_status for r in S.silver_claims(df, D(2025, 2, 1)).collect()] == ["Closed"]
