"""History analytics and approximate summaries against brute-force Python."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from riskledger.plans import analytics as A
from riskledger.runtime import OPEN_END

D = dt.date
FACT = ("claim_id string, claim_status string, reserve_amount decimal(15,2), settlement_amount decimal(15,2), "
        "loss_date date, scd_start_date date, scd_end_date date, is_current int")


def _fact(seed=3, n=60):
    rng = random.Random(seed)
    statuses = ["Open", "Closed", "Reopened", "Denied", "Pending", None]
    rows = []
    for i in range(n):
        start = D(2019, 1, 1) + dt.timedelta(days=rng.randrange(0, 1800))
        loss = start - dt.timedelta(days=rng.randrange(0, 400)) if rng.random() > 0.1 else None
        k = rng.randrange(1, 5)
        days = sorted({start + dt.timedelta(days=rng.randrange(0, 900)) for _ in range(k)} | {start})
        for j, d in enumerate(days):
            end = days[j + 1] if j + 1 < len(days) else OPEN_END
            reserve = Decimal(rng.randrange(0, 100000)) / 100 if rng.random() > 0.1 else None
            settled = Decimal(rng.randrange(0, 100000)) / 100 if rng.random() > 0.5 else None
            rows.append((f"C{i}", rng.choice(statuses), reserve, settled, loss, d, end, int(end == OPEN_END)))
    return rows


def test_triangle_matches_brute_force(spark):
    rows = _fact()
    got = {(r.accident_year, r.development_year): (r.claim_count, r.paid_total, r.reserve_total)
           for r in A.loss_development_triangle(spark.createDataFrame(rows, FACT)).collect()}
    want = {}
    for year in range(2019, 2025):
        v = D(year, 12, 31)
        for (_, _, reserve, settled, loss, start, end, _) in rows:
            if start <= v < end and loss is not None and loss <= v:
                key = (loss.year, year - loss.year + 1)
                n, p, r = want.get(key, (0, Decimal(0), Decimal(0)))
                want[key] = (n + 1, p + (settled or 0), r + (reserve or 0))
    assert got == want


def test_lifecycle_reopened_and_durations(spark):
    rows = _fact(seed=5)
    fact = spark.createDataFrame(rows, FACT)
    life = {(r.claim_id, r.version_no): r for r in A.claim_lifecycle(fact).collect()}
    by_claim = {}
    for row in sorted(rows, key=lambda r: (r[0], r[5], r[6])):
        by_claim.setdefault(row[0], []).append(row)
    closed = {"Closed", "Denied"}
    for cid, versions in by_claim.items():
        for i, v in enumerate(versions):
            prev = versions[i - 1][1] if i else None
            got = life[(cid, i + 1)]
            assert (got.previous_status, got.is_reopening) == (prev, int(prev in closed and v[1] not in closed))
    reopened = {r.claim_id: (r.reopen_count, r.current_status) for r in A.reopened_claims(A.claim_lifecycle(fact)).collect()}
    for cid, versions in by_claim.items():
        n = sum(1 for i in range(1, len(versions)) if versions[i - 1][1] in closed and versions[i][1] not in closed)
        assert reopened.get(cid, (0, None))[0] == n
        if n:
            assert reopened[cid][1] == versions[-1][1]
    as_of = D(2025, 2, 1)
    durations = {(r.claim_id, r.claim_status): r.days_in_status for r in A.claim_status_durations(fact, as_of).collect()}
    want = {}
    for (cid, status, *_rest, start, end, _cur) in rows:
        want[(cid, status)] = want.get((cid, status), 0) + max(0, (min(end, as_of) - start).days)
    assert durations == want


def test_premium_in_force_matches_brute_force(spark):
    rng = random.Random(11)
    schema = "policy_id string, policy_status string, annual_premium decimal(15,2), scd_start_date date, scd_end_date date"
    rows = []
    for i in range(80):
        start = D(2018, 6, 1) + dt.timedelta(days=rng.randrange(0, 2400))
        end = OPEN_END if rng.random() < 0.4 else start + dt.timedelta(days=rng.randrange(1, 900))
        premium = Decimal(rng.randrange(100, 5000)) if rng.random() > 0.1 else None
        rows.append((f"P{i}", rng.choice(["Active", "Active", "Cancelled", "active"]), premium, start, end))
    got = {r.month_end: (r.policies_in_force, r.premium_in_force)
           for r in A.premium_in_force_by_month(spark.createDataFrame(rows, schema), D(2019, 1, 31), D(2024, 12, 31)).collect()}
    assert len(got) == 72
    for e, (n, p) in got.items():
        live = [r for r in rows if r[1] == "Active" and r[3] <= e < r[4]]
        assert (n, p) == (len(live), sum((r[2] or Decimal(0) for r in live), Decimal(0)))


def test_chain_ladder_matches_definition(spark):
    paid = {(2019, 1): 100.0, (2019, 2): 150.0, (2019, 3): 165.0, (2020, 1): 120.0, (2020, 2): 170.0, (2021, 1): 90.0}
    tri = spark.createDataFrame([(a, k, 1, Decimal(str(v)), Decimal(0)) for (a, k), v in paid.items()],
                                "accident_year int, development_year int, claim_count bigint, paid_total decimal(25,2), reserve_total decimal(25,2)")
    got = {r.accident_year: r for r in A.chain_ladder_ultimates(tri).collect()}
    f1 = (150 + 170) / (100 + 120)
    f2 = 165 / 150
    assert abs(got[2021].cdf - f1 * f2) < 1e-9 and abs(got[2021].ultimate_paid - 90 * f1 * f2) < 1e-6
    assert abs(got[2020].cdf - f2) < 1e-9 and got[2019].cdf == 1.0 and got[2019].reserve_needed == 0.0


def test_approximations_within_bounds(spark):
    rng = random.Random(2)
    claims = spark.createDataFrame(
        [(f"C{i}", rng.choice(["Hail", "hail", None]), Decimal(rng.randrange(0, 10**6)) / 100, rng.randrange(-5, 90))
         for i in range(3000)],
        "claim_id string, peril_type string, reserve_amount decimal(15,2), fnol_lag_days int",
    )
    local = [r.asDict() for r in claims.collect()]
    for r in A.approx_reserve_quantiles_by_peril(claims).collect():
        values = sorted(x["reserve_amount"] for x in local if x["peril_type"] == r.peril_type)
        assert r.claim_count == len(values)
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(i + 1 - q * len(values)) for i in ranks) <= 0.01 * len(values) + 1
    lag = sorted(x["fnol_lag_days"] for x in local)
    row = A.approx_fnol_lag_percentiles(claims).first()
    assert row.claim_count == len(lag)
    for q, got in [(0.5, row.p50), (0.9, row.p90), (0.95, row.p95), (0.99, row.p99)]:
        ranks = [i for i, v in enumerate(lag) if v == got]
        assert ranks and min(abs(i + 1 - q * len(lag)) for i in ranks) <= 0.005 * len(lag) + 1


def test_audit_sample_is_stable_and_complete(spark):
    claims = spark.createDataFrame(
        [(f"C{i}", "P", "x", "Open", Decimal(1), "Y" if i % 50 == 0 else ("N" if i % 3 else None)) for i in range(20000)],
        "claim_id string, policy_id string, peril_type string, claim_status string, reserve_amount decimal(15,2), fraud_flag string",
    )
    sample = A.sample_claims_for_audit(claims)
    first = sorted(r.claim_id for r in sample.collect())
    assert first == sorted(r.claim_id for r in A.sample_claims_for_audit(claims.repartition(7)).collect())
    reasons = {r.claim_id: r.sample_reason for r in sample.collect()}
    assert sum(1 for i in range(0, 20000, 50) if reasons.get(f"C{i}") == "fraud") == 400
    others = 20000 - 400
    n_random = sum(1 for v in reasons.values() if v == "random")
    assert abs(n_random - 0.02 * others) <= 4 * (others * 0.02 * 0.98) ** 0.5
