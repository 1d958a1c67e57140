"""History analytics over the gold version tables, and approximate summaries.

Per-claim and per-policy sequences use windows partitioned by the key, whose
groups hold one key's versions (a handful per key).  Calendar series
(month ends, valuation dates) are generated from parameters and joined by
computed keys, never by cross joins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskledger.functions.cleanse import null_safe_differs
from riskledger.operators.history import snapshot_as_of
from riskledger.plans.gold import current
from riskledger.schemas import SUM_MONEY
from riskledger.sources.tables import stored

CLOSED_OR_DENIED = ["Closed", "Denied"]


def claims_star(
    fact: DataFrame, dim_policy: DataFrame, dim_customer: DataFrame, dim_agent: DataFrame, dim_coverage: DataFrame
) -> DataFrame:
    """Current claim facts with their current dimensions; missing dimensions give NULLs.

    Every dimension side is reduced to one row per key first, so a left
    join can never multiply a claim, and stored, so that a join can split a
    key that many claims share.
    """

    def one_per_key(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
        picked = df.groupBy(key).agg(F.max(F.struct(*cols)).alias("_v"))
        return stored(picked.select(key, *[F.col(f"_v.{c}").alias(c) for c in cols]), f"star-{key}")

    f = current(fact).select(
        "claim_id", "policy_id", "customer_id", "agent_id", "coverage_id", "peril_type", "claim_status",
        "reserve_amount", "settlement_amount", "loss_date",
    )
    pol = current(dim_policy).select("policy_id", "line_of_business", "policy_status", "annual_premium", "risk_state")
    cus = one_per_key(dim_customer, "customer_id", ["risk_tier", "address_state"])
    agt = one_per_key(dim_agent, "agent_id", ["agency_name"])
    cov = one_per_key(dim_coverage, "coverage_id", ["coverage_name", "coverage_type"])
    out = f.join(pol, "policy_id", "left").join(cus, "customer_id", "left").join(agt, "agent_id", "left")
    out = out.join(cov, "coverage_id", "left")
    return out.select(
        "claim_id", "policy_id", "customer_id", "agent_id", "coverage_id", "peril_type", "claim_status",
        "reserve_amount", "settlement_amount", "loss_date", "line_of_business", "policy_status",
        "annual_premium", "risk_state", "risk_tier", "address_state", "agency_name", "coverage_name",
        "coverage_type",
    )


def policy_snapshot_as_of(dim_policy: DataFrame, as_of: dt.date) -> DataFrame:
    return snapshot_as_of(dim_policy, as_of)


def claims_snapshot_as_of(fact: DataFrame, as_of: dt.date) -> DataFrame:
    return snapshot_as_of(fact, as_of)


def _by_version(key: str) -> Window:
    return Window.partitionBy(key).orderBy("scd_start_date", "scd_end_date")


def claim_lifecycle(fact: DataFrame) -> DataFrame:
    """One row per claim version with the status before it and a reopening flag."""
    w = _by_version("claim_id")
    prev = F.lag("claim_status").over(w)
    out = fact.select(
        "claim_id",
        F.row_number().over(w).alias("version_no"),
        "scd_start_date",
        "claim_status",
        prev.alias("previous_status"),
    )
    reopened = F.col("previous_status").isin(CLOSED_OR_DENIED) & ~F.coalesce(
        F.col("claim_status").isin(CLOSED_OR_DENIED), F.lit(False)
    )
    return out.withColumn("is_reopening", F.when(reopened, 1).otherwise(0))


def reopened_claims(lifecycle: DataFrame) -> DataFrame:
    """Claims reopened after being closed or denied: how often, when first, status now."""
    reopen = F.col("is_reopening") == 1
    out = lifecycle.groupBy("claim_id").agg(
        F.count_if(reopen).cast("int").alias("reopen_count"),
        F.min(F.when(reopen, F.col("scd_start_date"))).alias("first_reopened"),
        F.max_by("claim_status", "version_no").alias("current_status"),
    )
    return out.where(F.col("reopen_count") > 0)


def loss_development_triangle(
    fact: DataFrame, first_year: int = 2019, last_year: int = 2024, by: Sequence[str] = ()
) -> DataFrame:
    """Paid and reserved totals by accident year and development year, for each group of ``by``.

    Each version is expanded to the year-end valuation dates it is valid on
    (``start <= Dec 31 < end``, within the valuation years), which is at most
    one row per valuation year; then one grouped aggregate sums them.
    """
    # Dec 31 of the start year is never before the start; Dec 31 of the end
    # year is never before the end, so the last valid year is the one before.
    first_val = F.greatest(F.year("scd_start_date"), F.lit(first_year))
    last_val = F.least(F.year("scd_end_date") - 1, F.lit(last_year))
    years = F.when(first_val <= last_val, F.sequence(first_val, last_val))
    valued = fact.where(F.col("loss_date").isNotNull()).select(
        *by, "loss_date", "reserve_amount", "settlement_amount", F.explode(years).alias("val_year")
    )
    val_date = F.make_date(F.col("val_year"), F.lit(12), F.lit(31))
    valued = valued.where(F.col("loss_date") <= val_date)
    acc = F.year("loss_date")
    return valued.groupBy(*by, acc.alias("accident_year"), (F.col("val_year") - acc + 1).alias("development_year")).agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.sum(F.coalesce("settlement_amount", F.lit(0))).cast(SUM_MONEY).alias("paid_total"),
        F.sum(F.coalesce("reserve_amount", F.lit(0))).cast(SUM_MONEY).alias("reserve_total"),
    )


def chain_ladder_ultimates(triangle: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Ultimate paid losses per accident year by the chain-ladder method.

    Every group of the columns ``by`` is projected with its own factors.
    The triangle has one row per group, accident year and development year
    (a few dozen per group), so the windows run over small data.
    """
    k = F.col("development_year")
    paid = triangle.select(*by, "accident_year", "development_year", F.col("paid_total").cast("double").alias("p"))
    along = Window.partitionBy(*by, "accident_year").orderBy("development_year")
    pairs = paid.withColumn("p_next", F.when(F.lead(k).over(along) == k + 1, F.lead("p").over(along)))
    factors = pairs.where(F.col("p_next").isNotNull()).groupBy(*by, "development_year").agg(
        F.sum("p_next").alias("num"), F.sum("p").alias("den")
    )
    latest = paid.groupBy(*by, "accident_year").agg(F.max_by("p", k).alias("paid_to_date"), F.max(k).alias("development_year"))
    # Each year multiplies the factors from its latest development year on; its own row counts as 1.
    steps = factors.select(
        *by, "development_year", F.when(F.col("den") != 0, F.col("num") / F.col("den")).otherwise(F.lit(1.0)).alias("f")
    ).unionByName(latest.withColumn("f", F.lit(1.0)), allowMissingColumns=True)
    from_k = Window.partitionBy(*by).orderBy(k.desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    projected = steps.withColumn("cdf", F.product("f").over(from_k)).where(F.col("accident_year").isNotNull())
    ultimate = F.col("paid_to_date") * F.col("cdf")
    return projected.select(
        *by,
        "accident_year",
        k.alias("latest_development_year"),
        "paid_to_date",
        "cdf",
        ultimate.alias("ultimate_paid"),
        (ultimate - F.col("paid_to_date")).alias("reserve_needed"),
    )


def month_ends(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """Month-end dates from ``first``'s month to ``last``'s month."""
    months = (last.year - first.year) * 12 + last.month - first.month + 1
    start = dt.date(first.year, first.month, 1)
    return spark.range(months).select(F.last_day(F.add_months(F.lit(start), F.col("id").cast("int"))).alias("month_end"))


def premium_in_force_by_month(dim_policy: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Month-end count and premium of active policy versions.

    A version is in force on the month ends in ``[last_day(start),
    last_day(end))``; it adds itself at the first and removes itself at the
    second, and a running sum over the month series gives the totals, so
    each version is touched once whatever its length.
    """
    spark = dim_policy.sparkSession
    first_end = F.last_day(F.lit(first))
    active = dim_policy.where(F.col("policy_status") == "Active")
    premium = F.coalesce("annual_premium", F.lit(0))
    opens = active.select(F.greatest(F.last_day("scd_start_date"), first_end).alias("month_end"),
                          F.lit(1).alias("d_n"), premium.alias("d_p"))
    closes = active.select(F.greatest(F.last_day("scd_end_date"), first_end).alias("month_end"),
                           F.lit(-1).alias("d_n"), (-premium).alias("d_p"))
    deltas = opens.unionByName(closes).groupBy("month_end").agg(F.sum("d_n").alias("d_n"), F.sum("d_p").alias("d_p"))
    series = month_ends(spark, first, last)
    # Deltas before the first month end are folded into it above; later ones never count.
    joined = series.join(deltas, "month_end", "left")
    upto = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "month_end",
        F.coalesce(F.sum("d_n").over(upto), F.lit(0)).cast("long").alias("policies_in_force"),
        F.coalesce(F.sum("d_p").over(upto), F.lit(0)).cast(SUM_MONEY).alias("premium_in_force"),
    )


def reserve_movements_by_month(fact: DataFrame) -> DataFrame:
    """Monthly reserve movement from successive claim versions (NULL reserve as 0)."""
    reserve = F.coalesce("reserve_amount", F.lit(0))
    prev = F.coalesce(F.lag(reserve).over(_by_version("claim_id")), F.lit(0))
    moves = fact.select(F.trunc("scd_start_date", "month").alias("month_start"), (reserve - prev).alias("move"))
    return moves.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("move").cast(SUM_MONEY).alias("reserve_change")
    )


def policy_version_changes(dim_policy: DataFrame) -> DataFrame:
    """Which tracked attributes changed at each new policy version."""
    w = _by_version("policy_id")

    def changed(c: str) -> Column:
        return null_safe_differs(F.lag(c).over(w), F.col(c))

    out = dim_policy.select(
        "policy_id",
        "scd_start_date",
        F.lag(F.lit(1)).over(w).isNotNull().alias("_has_prev"),
        changed("annual_premium").alias("premium_changed"),
        changed("policy_status").alias("status_changed"),
        changed("coverage_limit").alias("limit_changed"),
        F.lag("annual_premium").over(w).alias("old_premium"),
        F.col("annual_premium").alias("new_premium"),
    )
    return out.where("_has_prev").drop("_has_prev")


def claim_status_durations(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Days each claim spent in each status, versions cut off at ``as_of``."""
    end = F.least(F.col("scd_end_date"), F.lit(as_of))
    days = F.greatest(F.datediff(end, F.col("scd_start_date")), F.lit(0))
    return fact.groupBy("claim_id", "claim_status").agg(
        F.sum(days).cast("long").alias("days_in_status"), F.count(F.lit(1)).cast("int").alias("version_count")
    )


# --- approximate summaries ---------------------------------------------------


def approx_distinct_claimants_by_month(claims: DataFrame, policies: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers with a loss per month (HyperLogLog++).

    Claims are first reduced to distinct ``(policy_id, month)`` pairs, so a
    policy with a large share of all claims joins as a few rows.
    """
    pairs = (
        claims.where(F.col("loss_date").isNotNull())
        .select("policy_id", F.trunc("loss_date", "month").alias("loss_month"))
        .distinct()
    )
    owners = policies.where(F.col("customer_id").isNotNull()).select("policy_id", "customer_id")
    joined = pairs.join(owners, "policy_id")
    return joined.groupBy("loss_month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("claimants_estimate")
    )


def approx_reserve_quantiles_by_peril(claims: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile reserve per peril (rank error 1/accuracy)."""
    q = F.percentile_approx("reserve_amount", [0.5, 0.9, 0.99], accuracy)
    out = claims.where(F.col("reserve_amount").isNotNull()).groupBy("peril_type").agg(
        F.count(F.lit(1)).alias("claim_count"), q.alias("_q")
    )
    return out.select(
        "peril_type", "claim_count", *[F.col("_q")[i].cast("decimal(15,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def approx_fnol_lag_percentiles(claims: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Percentiles of the loss-to-notice delay over all claims (rank error 1/accuracy)."""
    q = F.percentile_approx("fnol_lag_days", [0.5, 0.9, 0.95, 0.99], accuracy)
    out = claims.where(F.col("fnol_lag_days").isNotNull()).agg(F.count(F.lit(1)).alias("claim_count"), q.alias("_q"))
    return out.select(
        "claim_count", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p95", "p99"])]
    )


def uniform_from_key(key: Column | str, seed: int) -> Column:
    """A deterministic pseudo-random number in [0, 1) per key value.

    Unlike ``rand()``, it does not depend on how rows are partitioned, so a
    rerun draws the same sample.
    """
    key = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(key, F.lit(seed))
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)


def sample_claims_for_audit(claims: DataFrame, rate: float = 0.02, seed: int = 20250201) -> DataFrame:
    """Every fraud-flagged claim plus an independent ``rate`` sample of the others."""
    fraud = F.col("fraud_flag") == "Y"
    reason = F.when(fraud, F.lit("fraud")).when(uniform_from_key("claim_id", seed) < rate, F.lit("random"))
    out = claims.select(
        "claim_id", "policy_id", "peril_type", "claim_status", "reserve_amount", "fraud_flag", reason.alias("sample_reason")
    )
    return out.where(F.col("sample_reason").isNotNull())


# --- reference SQL (DuckDB) over the raw views, built on the replayed history SQL ----


def _reference_sql() -> dict[str, str]:
    from riskledger.plans.replay import DIM_POLICY_HISTORY_SQL as DIM, FACT_CLAIMS_HISTORY_SQL as FACT
    from riskledger.plans.reports import _with_silver

    w = "WINDOW w AS (PARTITION BY claim_id ORDER BY scd_start_date, scd_end_date)"
    lifecycle = f"""
SELECT claim_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version_no, scd_start_date, claim_status,
       LAG(claim_status) OVER w AS previous_status,
       CASE WHEN LAG(claim_status) OVER w IN ('Closed', 'Denied')
             AND NOT COALESCE(claim_status IN ('Closed', 'Denied'), FALSE) THEN 1 ELSE 0 END AS is_reopening
FROM ({FACT}) {w}"""
    triangle = f"""
SELECT CAST(YEAR(loss_date) AS INTEGER) AS accident_year, CAST(v - YEAR(loss_date) + 1 AS INTEGER) AS development_year,
       COUNT(*) AS claim_count, CAST(SUM(COALESCE(settlement_amount, 0)) AS DECIMAL(25,2)) AS paid_total,
       CAST(SUM(COALESCE(reserve_amount, 0)) AS DECIMAL(25,2)) AS reserve_total
FROM ({FACT}) f JOIN (SELECT CAST(range AS INTEGER) AS v FROM range(2019, 2025)) y
  ON f.scd_start_date <= MAKE_DATE(v, 12, 31) AND MAKE_DATE(v, 12, 31) < f.scd_end_date
WHERE loss_date IS NOT NULL AND loss_date <= MAKE_DATE(v, 12, 31)
GROUP BY 1, 2"""
    in_force = f"""
SELECT e.month_end, COUNT(d.policy_id) AS policies_in_force,
       CAST(COALESCE(SUM(COALESCE(d.annual_premium, 0)), 0) AS DECIMAL(25,2)) AS premium_in_force
FROM (SELECT CAST(LAST_DAY(CAST(range AS DATE)) AS DATE) AS month_end
      FROM range(DATE '2019-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)) e
LEFT JOIN ({DIM}) d ON d.policy_status = 'Active' AND d.scd_start_date <= e.month_end AND e.month_end < d.scd_end_date
GROUP BY e.month_end"""
    movements = f"""
SELECT CAST(DATE_TRUNC('month', scd_start_date) AS DATE) AS month_start, COUNT(*) AS versions,
       CAST(SUM(COALESCE(reserve_amount, 0) - COALESCE(prev, 0)) AS DECIMAL(25,2)) AS reserve_change
FROM (SELECT *, LAG(COALESCE(reserve_amount, 0)) OVER w AS prev FROM ({FACT}) {w}) GROUP BY 1"""
    pw = "WINDOW w AS (PARTITION BY policy_id ORDER BY scd_start_date, scd_end_date)"
    changes = f"""
SELECT policy_id, scd_start_date, premium_changed, status_changed, limit_changed, old_premium, new_premium FROM (
  SELECT policy_id, scd_start_date, ROW_NUMBER() OVER w > 1 AS has_prev,
         annual_premium IS DISTINCT FROM LAG(annual_premium) OVER w AS premium_changed,
         policy_status IS DISTINCT FROM LAG(policy_status) OVER w AS status_changed,
         coverage_limit IS DISTINCT FROM LAG(coverage_limit) OVER w AS limit_changed,
         LAG(annual_premium) OVER w AS old_premium, annual_premium AS new_premium
  FROM ({DIM}) {pw}
) WHERE has_prev"""
    durations = f"""
SELECT claim_id, claim_status,
       CAST(SUM(GREATEST(LEAST(scd_end_date, DATE '2025-02-01') - scd_start_date, 0)) AS BIGINT) AS days_in_status,
       CAST(COUNT(*) AS INTEGER) AS version_count
FROM ({FACT}) GROUP BY claim_id, claim_status"""
    reopened = f"""
SELECT claim_id, CAST(COUNT(*) FILTER (WHERE is_reopening = 1) AS INTEGER) AS reopen_count,
       MIN(scd_start_date) FILTER (WHERE is_reopening = 1) AS first_reopened,
       ARG_MAX_NULL(claim_status, version_no) AS current_status
FROM ({lifecycle}) GROUP BY claim_id HAVING COUNT(*) FILTER (WHERE is_reopening = 1) > 0"""
    dim_customer = _with_silver("""
SELECT * EXCLUDE (source_system, silver_load_date), DATE '2025-02-01' AS gold_load_date FROM silver_customer
WHERE customer_id IS NOT NULL""")
    dim_agent = _with_silver("""
SELECT agent_id, agent_first_name, agent_last_name, agent_email, agent_phone, agency_name, agency_city, agency_state,
       agency_zip, license_number, line_of_business, is_active, hire_date, termination_date, DATE '2025-02-01' AS gold_load_date
FROM silver_agent WHERE agent_id IS NOT NULL""")
    dim_coverage = """
SELECT coverage_id, coverage_name, line_of_business, coverage_type, min_limit, max_limit, min_deductible, max_deductible,
       effective_date, CAST(is_active AS INTEGER) AS is_active, DATE '2025-02-01' AS gold_load_date FROM coverages"""
    star = f"""
WITH dc AS ({dim_customer}), da AS ({dim_agent}), dv AS ({dim_coverage})
SELECT f.claim_id, f.policy_id, f.customer_id, f.agent_id, f.coverage_id, f.peril_type, f.claim_status, f.reserve_amount,
       f.settlement_amount, f.loss_date, p.line_of_business, p.policy_status, p.annual_premium, p.risk_state,
       c.risk_tier, c.address_state, a.agency_name, v.coverage_name, v.coverage_type
FROM ({FACT}) f
LEFT JOIN ({DIM}) p ON p.policy_id = f.policy_id AND p.is_current = 1
LEFT JOIN dc c ON c.customer_id = f.customer_id
LEFT JOIN da a ON a.agent_id = f.agent_id
LEFT JOIN dv v ON v.coverage_id = f.coverage_id
WHERE f.is_current = 1"""
    chain_ladder = f"""
WITH p AS (SELECT accident_year AS a, development_year AS k, CAST(paid_total AS DOUBLE) AS p FROM ({triangle})),
f AS (SELECT p1.k, SUM(p2.p) AS num, SUM(p1.p) AS den FROM p p1 JOIN p p2 ON p2.a = p1.a AND p2.k = p1.k + 1 GROUP BY p1.k),
ks AS (SELECT CAST(range AS INTEGER) AS k FROM range(1, (SELECT MAX(k) FROM p))),
fk AS (SELECT ks.k, CASE WHEN f.den IS NOT NULL AND f.den <> 0 THEN f.num / f.den ELSE 1.0 END AS f FROM ks LEFT JOIN f USING (k)),
latest AS (SELECT a, MAX(k) AS lk, ARG_MAX(p, k) AS ptd FROM p GROUP BY a)
SELECT a AS accident_year, lk AS latest_development_year, ptd AS paid_to_date,
       COALESCE((SELECT PRODUCT(f) FROM fk WHERE fk.k >= latest.lk), 1.0) AS cdf,
       ptd * COALESCE((SELECT PRODUCT(f) FROM fk WHERE fk.k >= latest.lk), 1.0) AS ultimate_paid,
       ptd * COALESCE((SELECT PRODUCT(f) FROM fk WHERE fk.k >= latest.lk), 1.0) - ptd AS reserve_needed
FROM latest"""
    return {
        "chain_ladder_ultimates": chain_ladder,
        "policy_snapshot_as_of": f"SELECT * FROM ({DIM}) WHERE scd_start_date <= DATE '2023-12-31' AND DATE '2023-12-31' < scd_end_date",
        "claims_snapshot_as_of": f"SELECT * FROM ({FACT}) WHERE scd_start_date <= DATE '2023-12-31' AND DATE '2023-12-31' < scd_end_date",
        "claim_lifecycle": lifecycle,
        "reopened_claims": reopened,
        "loss_development_triangle": triangle,
        "premium_in_force_by_month": in_force,
        "reserve_movements_by_month": movements,
        "policy_version_changes": changes,
        "claim_status_durations": durations,
        "dim_customer": dim_customer,
        "dim_agent": dim_agent,
        "dim_coverage": dim_coverage,
        "claims_star": star,
    }


REFERENCE_SQL = _reference_sql()


def policy_status_transitions_by_month(dim_policy: DataFrame) -> DataFrame:
    """Policy status changes per month: from which status to which, and how many.

    Read from the policy history: each version whose status differs from its
    predecessor's (NULL counted as a status of its own) is one transition,
    dated by the month the new version opened.
    """
    w = _by_version("policy_id")
    prev = F.lag("policy_status").over(w)
    moves = dim_policy.select(
        F.trunc("scd_start_date", "month").alias("month_start"),
        prev.alias("from_status"),
        F.col("policy_status").alias("to_status"),
        F.lag(F.lit(1)).over(w).isNotNull().alias("_has_prev"),
    ).where(F.col("_has_prev") & null_safe_differs(F.col("from_status"), F.col("to_status")))
    return moves.groupBy("month_start", "from_status", "to_status").agg(F.count(F.lit(1)).alias("policies"))


def _transitions_sql() -> str:
    from riskledger.plans.replay import DIM_POLICY_HISTORY_SQL as DIM

    return f"""
SELECT CAST(DATE_TRUNC('month', scd_start_date) AS DATE) AS month_start, from_status, to_status, COUNT(*) AS policies
FROM (SELECT scd_start_date, policy_status AS to_status,
             LAG(policy_status) OVER w AS from_status, ROW_NUMBER() OVER w > 1 AS has_prev
      FROM ({DIM}) WINDOW w AS (PARTITION BY policy_id ORDER BY scd_start_date, scd_end_date))
WHERE has_prev AND from_status IS DISTINCT FROM to_status
GROUP BY 1, 2, 3"""
