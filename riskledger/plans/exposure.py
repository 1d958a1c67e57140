"""Claims against what their policies covered and earned at the time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskledger.plans.analytics import chain_ladder_ultimates, loss_development_triangle
from riskledger.plans.gold import current
from riskledger.plans.replay import FACT_CLAIMS_HISTORY_SQL
from riskledger.plans.reports import OPEN_STATUSES, _with_silver
from riskledger.runtime import OPEN_END, checkpoint
from riskledger.schemas import SUM_MONEY
from riskledger.sources.tables import stored


def claims_over_limit(claims: DataFrame, dim_policy: DataFrame) -> DataFrame:
    """Claims settled above the limit that their policy had on the day of the loss.

    A loss before the policy's first version is measured by that version.
    """
    by_start = Window.partitionBy("policy_id").orderBy("scd_start_date")
    since = F.when(F.row_number().over(by_start) == 1, F.make_date(F.lit(1), F.lit(1), F.lit(1))).otherwise(F.col("scd_start_date"))
    limits = dim_policy.select(
        F.col("policy_id").alias("_policy"), since.alias("_from"), F.col("scd_end_date").alias("_to"),
        F.col("scd_start_date").alias("policy_version_start"), "coverage_limit",
    )
    # Stored, so that the join can split a policy with a large share of all claims.
    limits = stored(limits.where(F.col("coverage_limit").isNotNull()), "policy-limits")
    valid = (
        (F.col("policy_id") == F.col("_policy")) & (F.col("loss_date") >= F.col("_from")) & (F.col("loss_date") < F.col("_to"))
        & (F.col("settlement_amount") > F.col("coverage_limit"))
    )
    return claims.select("claim_id", "policy_id", "loss_date", "settlement_amount").join(limits, valid).select(
        "claim_id", "policy_id", "loss_date", "settlement_amount", "coverage_limit", "policy_version_start",
        (F.col("settlement_amount") - F.col("coverage_limit")).cast("decimal(16,2)").alias("excess_amount"),
    )


def earned_loss_ratio_by_quarter(
    policies: DataFrame, claims: DataFrame, first_year: int = 2019, last_year: int = 2024
) -> DataFrame:
    """Settlements against the premium earned in the same quarter, per line of business.

    A policy earns a 365th of its annual premium on every day from its
    effective date to its expiry or cancellation.  Claims are summed per
    policy before they meet it, so no premium is repeated.
    """
    first, end = dt.date(first_year, 1, 1), dt.date(last_year + 1, 1, 1)
    starts = F.greatest("effective_date", F.lit(first))
    stops = F.least("expiration_date", "cancellation_date", F.lit(end))
    covered = policies.where(
        F.col("annual_premium").isNotNull() & F.col("effective_date").isNotNull() & F.col("expiration_date").isNotNull()
    ).select("line_of_business", "annual_premium", starts.alias("starts"), stops.alias("stops")).where("starts < stops")
    quarters = F.sequence(F.trunc("starts", "quarter"), F.date_sub("stops", 1), F.expr("interval 3 months"))
    days = F.datediff(
        F.least("stops", F.add_months("quarter_start", 3)), F.greatest("starts", "quarter_start")
    )
    earned = (
        covered.withColumn("quarter_start", F.explode(quarters))
        .groupBy("quarter_start", "line_of_business")
        .agg((F.sum(F.col("annual_premium") * days).cast("double") / 365).alias("earned"))
        .select("quarter_start", "line_of_business", "earned", F.lit(0).cast("long").alias("n"), F.lit(0).cast(SUM_MONEY).alias("settled"))
    )
    per_policy = (
        claims.where((F.col("loss_date") >= F.lit(first)) & (F.col("loss_date") < F.lit(end)))
        .groupBy("policy_id", F.trunc("loss_date", "quarter").alias("quarter_start"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("settlement_amount", F.lit(0))).alias("settled"))
    )
    lossy = per_policy.join(policies.select("policy_id", "line_of_business"), "policy_id").select(
        "quarter_start", "line_of_business", F.lit(0.0).alias("earned"), "n", F.col("settled").cast(SUM_MONEY).alias("settled")
    )
    sums = earned.unionByName(lossy).groupBy("quarter_start", "line_of_business").agg(
        F.sum("earned").alias("earned_premium"),
        F.sum("n").alias("claim_count"),
        F.sum("settled").cast(SUM_MONEY).alias("total_settlement"),
    )
    ratio = F.when(F.col("earned_premium") != 0, F.col("total_settlement").cast("double") / F.col("earned_premium"))
    return sums.withColumn("loss_ratio", ratio)


def claims_ibnr_by_line(
    claim_versions: DataFrame, dim_policy: DataFrame, first_year: int = 2019, last_year: int = 2024
) -> DataFrame:
    """Chain-ladder ultimates and reserves per line of business and accident year.

    A claim belongs to its policy's current line; claims without one form a
    group of their own.  Each policy's paid triangle is summed before the
    line is looked up, so a large policy brings a few rows to the join.
    """
    per_policy = loss_development_triangle(claim_versions, first_year, last_year, by=["policy_id"])
    lines = current(dim_policy).select("policy_id", "line_of_business")
    triangle = (
        per_policy.join(lines, "policy_id", "left")
        .groupBy("line_of_business", "accident_year", "development_year")
        .agg(F.sum("paid_total").cast(SUM_MONEY).alias("paid_total"))
    )
    # A few dozen rows per line, read twice by the method: computed once.
    return chain_ladder_ultimates(checkpoint(triangle), by=["line_of_business"])


def claims_outside_cover(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claims whose loss happened before their policy's cover began or once it had ended.

    Cover ends on the earlier of expiry and cancellation; that day itself is
    not covered.  A missing date sets no bound.  ``policies`` should be a
    stored table, so that the join can split a policy with very many claims.
    """
    cover = policies.select(
        "policy_id", "effective_date", F.least("expiration_date", "cancellation_date").alias("cover_end"),
        F.when(F.col("cancellation_date") < F.coalesce("expiration_date", F.lit(OPEN_END)), "cancelled").otherwise("expired").alias("_ended"),
    ).where(F.col("effective_date").isNotNull() | F.col("cover_end").isNotNull())
    early, late = F.col("loss_date") < F.col("effective_date"), F.col("loss_date") >= F.col("cover_end")
    losses = claims.where(F.col("loss_date").isNotNull()).select("claim_id", "policy_id", "claim_status", "loss_date", "settlement_amount")
    return losses.join(cover, "policy_id").where(early | late).select(
        "claim_id", "policy_id", "claim_status", "loss_date", "effective_date", "cover_end",
        F.when(early, "not started").otherwise(F.col("_ended")).alias("reason"), "settlement_amount",
    )


def reserve_runoff(claim_versions: DataFrame, first_year: int = 2019, last_year: int = 2023) -> DataFrame:
    """Reserves held on open claims at each year end against what was paid since and is still reserved.

    One window per claim brings its current amounts to all of its versions,
    so the history is shuffled once by claim and then summed.
    """
    paid, reserve = (F.coalesce(c, F.lit(0)) for c in ("settlement_amount", "reserve_amount"))
    is_open, is_current = F.col("claim_status").isin(OPEN_STATUSES), F.col("is_current") == 1
    claim = Window.partitionBy("claim_id")
    versions = claim_versions.select(
        "scd_start_date", "scd_end_date", is_open.alias("open"), F.year("loss_date").alias("accident_year"), paid.alias("paid"), reserve.alias("reserve"),
        F.max(F.when(is_current, paid)).over(claim).alias("paid_now"), F.max(F.when(is_current & is_open, reserve)).over(claim).alias("reserve_now"),
    )
    year_ends = F.array(*[F.lit(dt.date(y, 12, 31)) for y in range(first_year, last_year + 1)])
    valid = F.filter(year_ends, lambda v: (v >= F.col("scd_start_date")) & (v < F.col("scd_end_date")))
    held = versions.where("open").withColumn("valuation_date", F.explode(valid))
    sums = held.groupBy("valuation_date", "accident_year").agg(
        F.count(F.lit(1)).alias("open_claims"),
        F.sum("reserve").cast(SUM_MONEY).alias("reserves_held"),
        F.sum(F.col("paid_now") - F.col("paid")).cast(SUM_MONEY).alias("paid_since"),
        F.sum(F.coalesce("reserve_now", F.lit(0))).cast(SUM_MONEY).alias("reserves_left"),
    )
    return sums.withColumn("shortfall", (F.col("paid_since") + F.col("reserves_left") - F.col("reserves_held")).cast(SUM_MONEY))


CLAIMS_OUTSIDE_COVER_SQL = _with_silver("""
SELECT c.claim_id, c.policy_id, c.claim_status, c.loss_date, p.effective_date, LEAST(p.expiration_date, p.cancellation_date) AS cover_end,
  CASE WHEN c.loss_date < p.effective_date THEN 'not started'
       WHEN p.cancellation_date < p.expiration_date OR p.expiration_date IS NULL THEN 'cancelled' ELSE 'expired' END AS reason,
  c.settlement_amount
FROM silver_claims c JOIN silver_policy p ON p.policy_id = c.policy_id
WHERE c.loss_date < p.effective_date OR c.loss_date >= LEAST(p.expiration_date, p.cancellation_date)""")

RESERVE_RUNOFF_SQL = f"""
WITH versions AS ({FACT_CLAIMS_HISTORY_SQL}),
held AS (
  SELECT MAKE_DATE(y.y::INT, 12, 31) AS valuation_date, YEAR(v.loss_date)::INT AS accident_year,
    COALESCE(v.reserve_amount, 0) AS held, COALESCE(n.settlement_amount, 0) - COALESCE(v.settlement_amount, 0) AS paid,
    CASE WHEN n.claim_status IN ('Open', 'Pending', 'Reopened') THEN COALESCE(n.reserve_amount, 0) ELSE 0 END AS remaining
  FROM versions v JOIN versions n ON n.claim_id = v.claim_id AND n.is_current = 1
  JOIN RANGE(2019, 2024) y(y) ON MAKE_DATE(y.y::INT, 12, 31) >= v.scd_start_date AND MAKE_DATE(y.y::INT, 12, 31) < v.scd_end_date
  WHERE v.claim_status IN ('Open', 'Pending', 'Reopened')
)
SELECT valuation_date, accident_year, COUNT(*) AS open_claims, SUM(held) AS reserves_held, SUM(paid) AS paid_since,
  SUM(remaining) AS reserves_left, SUM(paid) + SUM(remaining) - SUM(held) AS shortfall
FROM held GROUP BY 1, 2"""
