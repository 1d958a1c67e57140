"""Dashboard reports over the current silver tables.

Reports that relate claims to policies first aggregate claims per policy
(map-side partial aggregation shrinks even a policy holding a large share of
all claims to one row per task), then join that to the one-row-per-policy
silver table, so premium is summed over policies and never over joined
claim rows, and no join fans out.  Sums of money are ``decimal(25,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskledger.schemas import SUM_MONEY

OPEN_STATUSES = ["Open", "Pending", "Reopened"]
CLOSED_STATUSES = ["Closed", "Denied"]


def _money_sum(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast(SUM_MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL when either is NULL or the denominator is 0."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def claims_per_policy(claims: DataFrame) -> DataFrame:
    """Per policy id: claim count, settlements, and open claims."""
    return claims.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("_claims"),
        F.sum("settlement_amount").alias("_settled"),
        F.count_if(F.col("claim_status").isin(OPEN_STATUSES)).alias("_open"),
    )


def policies_with_claims(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Each silver policy with its claims' totals; claims on unknown policies drop out."""
    return policies.join(claims_per_policy(claims), "policy_id", "left")


def _book(group_cols: list[str], policies: DataFrame, claims: DataFrame) -> DataFrame:
    book = policies_with_claims(policies, claims)
    return book.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("policy_count"),
        _money_sum("annual_premium").alias("total_premium"),
        F.coalesce(F.sum("_claims"), F.lit(0)).cast("long").alias("claim_count"),
        _money_sum("_settled").alias("total_settlement"),
    )


def loss_ratio_by(column: str, policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Premium, settlements and loss ratio per value of a policy column."""
    out = _book([column], policies, claims)
    return out.withColumn("loss_ratio", ratio(F.col("total_settlement"), F.col("total_premium")))


def agent_scorecard(agents: DataFrame, policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Per silver agent: policies written, premium, claims, settlements and loss ratio."""
    book = _book(["agent_id"], policies, claims)
    out = agents.select("agent_id", "agency_name").join(book, "agent_id", "left")
    return out.select(
        "agent_id",
        "agency_name",
        F.coalesce("policy_count", F.lit(0)).cast("long").alias("policy_count"),
        "total_premium",
        F.coalesce("claim_count", F.lit(0)).cast("long").alias("claim_count"),
        "total_settlement",
        ratio(F.col("total_settlement"), F.col("total_premium")).alias("loss_ratio"),
    )


def customer_summary(customers: DataFrame, policies: DataFrame, claims: DataFrame) -> DataFrame:
    """One row per silver customer with policy, premium, claim and settlement totals."""
    book = policies_with_claims(policies, claims).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("policy_count"),
        F.count_if(F.col("policy_status") == "Active").alias("active_policies"),
        _money_sum("annual_premium").alias("total_premium"),
        F.sum("_claims").alias("claim_count"),
        F.sum("_open").alias("open_claims"),
        _money_sum("_settled").alias("total_settlement"),
    )
    out = customers.select("customer_id").join(book, "customer_id", "left")
    zero = F.lit(0)
    return out.select(
        "customer_id",
        F.coalesce("policy_count", zero).cast("long").alias("policy_count"),
        F.coalesce("active_policies", zero).cast("long").alias("active_policies"),
        "total_premium",
        F.coalesce("claim_count", zero).cast("long").alias("claim_count"),
        F.coalesce("open_claims", zero).cast("long").alias("open_claims"),
        "total_settlement",
    )


def claim_frequency_by_risk_tier(customers: DataFrame, policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Customers, policies, claims and claims per policy per customer risk tier."""
    tiers = customers.select("customer_id", "risk_tier")
    book = policies_with_claims(policies, claims).join(tiers, "customer_id", "left")
    by_policy = book.groupBy(F.col("risk_tier").alias("_tier")).agg(
        F.count(F.lit(1)).alias("policy_count"), F.coalesce(F.sum("_claims"), F.lit(0)).alias("claim_count")
    )
    by_customer = customers.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("customers"))
    out = by_customer.join(by_policy, by_customer["risk_tier"].eqNullSafe(by_policy["_tier"]), "full_outer")
    zero = F.lit(0)
    policy_count = F.coalesce("policy_count", zero).cast("long")
    claim_count = F.coalesce("claim_count", zero).cast("long")
    return out.select(
        F.coalesce("risk_tier", "_tier").alias("risk_tier"),
        F.coalesce("customers", zero).cast("long").alias("customers"),
        policy_count.alias("policy_count"),
        claim_count.alias("claim_count"),
        ratio(claim_count, policy_count).alias("claims_per_policy"),
    )


def claims_by_coverage(coverages: DataFrame, policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Per catalogue coverage: policies, claims and settlements."""
    book = _book(["coverage_id"], policies, claims)
    out = coverages.select("coverage_id", "coverage_name", "line_of_business").join(book, "coverage_id", "left")
    return out.select(
        "coverage_id",
        "coverage_name",
        "line_of_business",
        F.coalesce("policy_count", F.lit(0)).cast("long").alias("policy_count"),
        F.coalesce("claim_count", F.lit(0)).cast("long").alias("claim_count"),
        "total_settlement",
    )


def cancellations_by_reason_month(policies: DataFrame) -> DataFrame:
    """Cancelled policies and their premium per cancellation month and reason."""
    return (
        policies.where(F.col("policy_status") == "Cancelled")
        .groupBy(F.trunc("cancellation_date", "month").alias("cancel_month"), "cancellation_reason")
        .agg(F.count(F.lit(1)).alias("policy_count"), _money_sum("annual_premium").alias("premium_cancelled"))
    )


def top_policies_by_incurred(claims: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` policies with the largest incurred losses (reserves plus settlements).

    ``orderBy().limit()`` plans as a top-n per task merged in one final
    task, so only ``n`` rows per task move.
    """
    incurred = F.coalesce("reserve_amount", F.lit(0)) + F.coalesce("settlement_amount", F.lit(0))
    per_policy = claims.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("claim_count"), F.sum(incurred).cast("decimal(26,2)").alias("incurred")
    )
    top = per_policy.orderBy(F.col("incurred").desc(), F.col("policy_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("incurred").desc(), F.col("policy_id").asc()))
    return top.select(rank.alias("rank_no"), "policy_id", "claim_count", "incurred")


def adjuster_workload(claims: DataFrame) -> DataFrame:
    """Open caseload and open reserves per adjuster."""
    is_open = F.col("claim_status").isin(OPEN_STATUSES)
    return (
        claims.where(F.col("adjuster_id").isNotNull())
        .groupBy("adjuster_id")
        .agg(
            F.count_if(is_open).cast("long").alias("open_claims"),
            F.coalesce(_money_sum(F.when(is_open, F.coalesce("reserve_amount", F.lit(0)))), F.lit(0)).cast(SUM_MONEY).alias("open_reserve"),
            F.count_if(F.col("claim_status").isin(CLOSED_STATUSES)).cast("long").alias("closed_claims"),
        )
    )


def catastrophe_event_summary(claims: DataFrame) -> DataFrame:
    """Per catastrophe event: claims, loss dates, reserves, settlements and open claims."""
    return (
        claims.where(F.col("cat_event_name").isNotNull())
        .groupBy("cat_event_name")
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            F.min("loss_date").alias("first_loss"),
            F.max("loss_date").alias("last_loss"),
            _money_sum("reserve_amount").alias("total_reserve"),
            _money_sum("settlement_amount").alias("total_settlement"),
            F.count_if(F.col("claim_status").isin(OPEN_STATUSES)).cast("long").alias("open_claims"),
        )
    )


def fnol_lag_by_peril(claims: DataFrame) -> DataFrame:
    """Reporting delay per peril, including notices dated before the loss."""
    lag = F.col("fnol_lag_days")
    return (
        claims.where(lag.isNotNull())
        .groupBy("peril_type")
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            F.avg(lag).alias("avg_lag_days"),
            F.max(lag).alias("max_lag_days"),
            F.count_if(lag < 0).cast("long").alias("negative_lag_claims"),
            F.count_if(lag > 30).cast("long").alias("late_notice_claims"),
        )
    )


def settlement_days(claims: DataFrame) -> Column:
    return F.datediff("close_date", "fnol_date")


def settlement_days_by_peril(claims: DataFrame) -> DataFrame:
    """Mean and longest days from first notice to close per peril."""
    days = settlement_days(claims)
    return (
        claims.where(F.col("fnol_date").isNotNull() & F.col("close_date").isNotNull())
        .groupBy("peril_type")
        .agg(
            F.count(F.lit(1)).alias("closed_claims"),
            F.avg(days).alias("avg_settlement_days"),
            F.max(days).alias("max_settlement_days"),
        )
    )


def executive_kpis(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Headline figures: premium, counts, loss ratio, open claims, mean days to settle.

    Policies and claims are stacked into one narrow frame and summed in a
    single global aggregate, so no join is needed to put both in one row.
    """
    stacked = policies.select(
        F.lit(True).alias("_is_policy"), "annual_premium",
        *[F.lit(None).cast(t).alias(c) for c, t in
          [("settlement_amount", "decimal(15,2)"), ("claim_status", "string"), ("_days", "int")]],
    ).unionByName(
        claims.select(
            F.lit(False).alias("_is_policy"), F.lit(None).cast("decimal(15,2)").alias("annual_premium"),
            "settlement_amount", "claim_status", settlement_days(claims).alias("_days"),
        )
    )
    is_claim = ~F.col("_is_policy")
    out = stacked.agg(
        _money_sum("annual_premium").alias("total_premium"),
        F.count_if(F.col("_is_policy")).cast("long").alias("total_policies"),
        F.count_if(is_claim).cast("long").alias("total_claims"),
        _money_sum("settlement_amount").alias("total_settlement"),
        F.count_if(is_claim & (F.col("claim_status") == "Open")).cast("long").alias("open_claims"),
        F.avg("_days").alias("avg_settlement_days"),
    )
    return out.select(
        "total_premium",
        "total_policies",
        "total_claims",
        "total_settlement",
        ratio(F.col("total_settlement"), F.col("total_premium")).alias("loss_ratio"),
        "open_claims",
        "avg_settlement_days",
    )


def claims_kpis(claims: DataFrame) -> DataFrame:
    """Headline claim figures: totals, open, fraud and catastrophe claims, days to settle."""
    return claims.agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(F.col("claim_status") == "Open").cast("long").alias("open_claims"),
        F.count_if(F.col("fraud_flag") == "Y").cast("long").alias("fraud_claims"),
        F.count_if(F.col("cat_event_name").isNotNull()).cast("long").alias("cat_claims"),
        F.avg(settlement_days(claims)).alias("avg_settlement_days"),
    )


def count_by(df: DataFrame, column: str, count_name: str) -> DataFrame:
    """Rows per value of a column, values compared exactly; NULL is its own group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def premium_by_state(policies: DataFrame) -> DataFrame:
    return policies.groupBy("risk_state").agg(
        _money_sum("annual_premium").alias("total_premium"), F.count(F.lit(1)).alias("policy_count")
    )


def claims_by_month(claims: DataFrame) -> DataFrame:
    return claims.groupBy(F.trunc("loss_date", "month").alias("loss_month")).agg(F.count(F.lit(1)).alias("claim_count"))


def fraud_cat_by_status(claims: DataFrame) -> DataFrame:
    return claims.groupBy("claim_status").agg(
        F.count_if(F.col("fraud_flag") == "Y").cast("long").alias("fraud_claims"),
        F.count_if(F.col("cat_event_name").isNotNull()).cast("long").alias("cat_claims"),
    )


# --- reference SQL (DuckDB) over the raw views, built on the silver SQL ---------


def _with_silver(body: str) -> str:
    from riskledger.plans.silver import SILVER_AGENT_SQL, SILVER_CLAIMS_SQL, SILVER_COVERAGE_SQL
    from riskledger.plans.silver import SILVER_CUSTOMER_SQL, SILVER_POLICY_SQL

    return (
        f"WITH silver_claims AS ({SILVER_CLAIMS_SQL}), silver_policy AS ({SILVER_POLICY_SQL}), "
        f"silver_customer AS ({SILVER_CUSTOMER_SQL}), silver_agent AS ({SILVER_AGENT_SQL}), "
        f"silver_coverage AS ({SILVER_COVERAGE_SQL}) {body}"
    )


_RATIO = "CASE WHEN total_premium <> 0 THEN CAST(total_settlement AS DOUBLE) / CAST(total_premium AS DOUBLE) END"
_PER_POLICY = """
  per_policy AS (
    SELECT p.*, c.n_claims, c.settled, c.n_open FROM silver_policy p LEFT JOIN (
      SELECT policy_id, COUNT(*) AS n_claims, SUM(settlement_amount) AS settled,
             COUNT(*) FILTER (WHERE claim_status IN ('Open', 'Pending', 'Reopened')) AS n_open
      FROM silver_claims GROUP BY policy_id) c USING (policy_id))
"""


def _loss_ratio_sql(column: str) -> str:
    return _with_silver(f""", {_PER_POLICY},
  g AS (SELECT {column}, COUNT(*) AS policy_count, CAST(SUM(annual_premium) AS DECIMAL(25,2)) AS total_premium,
               CAST(COALESCE(SUM(n_claims), 0) AS BIGINT) AS claim_count,
               CAST(SUM(settled) AS DECIMAL(25,2)) AS total_settlement
        FROM per_policy GROUP BY {column})
SELECT {column}, policy_count, total_premium, claim_count, total_settlement, {_RATIO} AS loss_ratio FROM g""")


LOSS_RATIO_BY_LINE_SQL = _loss_ratio_sql("line_of_business")
LOSS_RATIO_BY_STATE_SQL = _loss_ratio_sql("risk_state")

AGENT_SCORECARD_SQL = _with_silver(f""", {_PER_POLICY},
  g AS (SELECT agent_id, COUNT(*) AS policy_count, CAST(SUM(annual_premium) AS DECIMAL(25,2)) AS total_premium,
               COALESCE(SUM(n_claims), 0) AS claim_count, CAST(SUM(settled) AS DECIMAL(25,2)) AS total_settlement
        FROM per_policy GROUP BY agent_id)
SELECT a.agent_id, a.agency_name, CAST(COALESCE(g.policy_count, 0) AS BIGINT) AS policy_count, g.total_premium,
       CAST(COALESCE(g.claim_count, 0) AS BIGINT) AS claim_count, g.total_settlement, {_RATIO} AS loss_ratio
FROM silver_agent a LEFT JOIN g USING (agent_id)""")

CUSTOMER_SUMMARY_SQL = _with_silver(f""", {_PER_POLICY},
  g AS (SELECT customer_id, COUNT(*) AS policy_count, COUNT(*) FILTER (WHERE policy_status = 'Active') AS active_policies,
               CAST(SUM(annual_premium) AS DECIMAL(25,2)) AS total_premium, SUM(n_claims) AS claim_count,
               SUM(n_open) AS open_claims, CAST(SUM(settled) AS DECIMAL(25,2)) AS total_settlement
        FROM per_policy GROUP BY customer_id)
SELECT c.customer_id, CAST(COALESCE(policy_count, 0) AS BIGINT) AS policy_count,
       CAST(COALESCE(active_policies, 0) AS BIGINT) AS active_policies, total_premium,
       CAST(COALESCE(claim_count, 0) AS BIGINT) AS claim_count, CAST(COALESCE(open_claims, 0) AS BIGINT) AS open_claims,
       total_settlement
FROM silver_customer c LEFT JOIN g USING (customer_id)""")

CLAIM_FREQUENCY_BY_RISK_TIER_SQL = _with_silver(f""", {_PER_POLICY},
  pt AS (SELECT c.risk_tier, COUNT(*) AS policy_count, COALESCE(SUM(p.n_claims), 0) AS claim_count
         FROM per_policy p LEFT JOIN silver_customer c USING (customer_id) GROUP BY c.risk_tier),
  ct AS (SELECT risk_tier, COUNT(*) AS customers FROM silver_customer GROUP BY risk_tier)
SELECT COALESCE(ct.risk_tier, pt.risk_tier) AS risk_tier, CAST(COALESCE(customers, 0) AS BIGINT) AS customers,
       CAST(COALESCE(policy_count, 0) AS BIGINT) AS policy_count, CAST(COALESCE(claim_count, 0) AS BIGINT) AS claim_count,
       CASE WHEN COALESCE(policy_count, 0) <> 0 THEN CAST(COALESCE(claim_count, 0) AS DOUBLE) / policy_count END AS claims_per_policy
FROM ct FULL OUTER JOIN pt ON ct.risk_tier IS NOT DISTINCT FROM pt.risk_tier""")

CLAIMS_BY_COVERAGE_SQL = _with_silver(f""", {_PER_POLICY},
  g AS (SELECT coverage_id, COUNT(*) AS policy_count, COALESCE(SUM(n_claims), 0) AS claim_count,
               CAST(SUM(settled) AS DECIMAL(25,2)) AS total_settlement FROM per_policy GROUP BY coverage_id)
SELECT v.coverage_id, v.coverage_name, v.line_of_business, CAST(COALESCE(policy_count, 0) AS BIGINT) AS policy_count,
       CAST(COALESCE(claim_count, 0) AS BIGINT) AS claim_count, total_settlement
FROM silver_coverage v LEFT JOIN g USING (coverage_id)""")

CANCELLATIONS_BY_REASON_MONTH_SQL = _with_silver("""
SELECT CAST(DATE_TRUNC('month', cancellation_date) AS DATE) AS cancel_month, cancellation_reason,
       COUNT(*) AS policy_count, CAST(SUM(annual_premium) AS DECIMAL(25,2)) AS premium_cancelled
FROM silver_policy WHERE policy_status = 'Cancelled' GROUP BY 1, 2""")

TOP_POLICIES_BY_INCURRED_SQL = _with_silver("""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY incurred DESC, policy_id) AS INTEGER) AS rank_no, policy_id, claim_count, incurred
FROM (SELECT policy_id, COUNT(*) AS claim_count,
             CAST(SUM(COALESCE(reserve_amount, 0) + COALESCE(settlement_amount, 0)) AS DECIMAL(26,2)) AS incurred
      FROM silver_claims GROUP BY policy_id)
ORDER BY incurred DESC, policy_id LIMIT 100""")

ADJUSTER_WORKLOAD_SQL = _with_silver("""
SELECT adjuster_id,
       COUNT(*) FILTER (WHERE claim_status IN ('Open', 'Pending', 'Reopened')) AS open_claims,
       CAST(COALESCE(SUM(COALESCE(reserve_amount, 0)) FILTER (WHERE claim_status IN ('Open', 'Pending', 'Reopened')), 0)
            AS DECIMAL(25,2)) AS open_reserve,
       COUNT(*) FILTER (WHERE claim_status IN ('Closed', 'Denied')) AS closed_claims
FROM silver_claims WHERE adjuster_id IS NOT NULL GROUP BY adjuster_id""")

CATASTROPHE_EVENT_SUMMARY_SQL = _with_silver("""
SELECT cat_event_name, COUNT(*) AS claim_count, MIN(loss_date) AS first_loss, MAX(loss_date) AS last_loss,
       CAST(SUM(reserve_amount) AS DECIMAL(25,2)) AS total_reserve,
       CAST(SUM(settlement_amount) AS DECIMAL(25,2)) AS total_settlement,
       COUNT(*) FILTER (WHERE claim_status IN ('Open', 'Pending', 'Reopened')) AS open_claims
FROM silver_claims WHERE cat_event_name IS NOT NULL GROUP BY cat_event_name""")

FNOL_LAG_BY_PERIL_SQL = _with_silver("""
SELECT peril_type, COUNT(*) AS claim_count, AVG(fnol_lag_days) AS avg_lag_days, MAX(fnol_lag_days) AS max_lag_days,
       COUNT(*) FILTER (WHERE fnol_lag_days < 0) AS negative_lag_claims,
       COUNT(*) FILTER (WHERE fnol_lag_days > 30) AS late_notice_claims
FROM silver_claims WHERE fnol_lag_days IS NOT NULL GROUP BY peril_type""")

SETTLEMENT_DAYS_BY_PERIL_SQL = _with_silver("""
SELECT peril_type, COUNT(*) AS closed_claims, AVG(close_date - fnol_date) AS avg_settlement_days,
       CAST(MAX(close_date - fnol_date) AS INTEGER) AS max_settlement_days
FROM silver_claims WHERE fnol_date IS NOT NULL AND close_date IS NOT NULL GROUP BY peril_type""")

EXECUTIVE_KPIS_SQL = _with_silver("""
, p AS (SELECT CAST(SUM(annual_premium) AS DECIMAL(25,2)) AS total_premium, COUNT(*) AS total_policies FROM silver_policy),
  c AS (SELECT COUNT(*) AS total_claims, CAST(SUM(settlement_amount) AS DECIMAL(25,2)) AS total_settlement,
               COUNT(*) FILTER (WHERE claim_status = 'Open') AS open_claims,
               AVG(close_date - fnol_date) AS avg_settlement_days FROM silver_claims)
SELECT total_premium, total_policies, total_claims, total_settlement,
       CASE WHEN total_premium <> 0 THEN CAST(total_settlement AS DOUBLE) / CAST(total_premium AS DOUBLE) END AS loss_ratio,
       open_claims, avg_settlement_days
FROM p, c""")

CLAIMS_KPIS_SQL = _with_silver("""
SELECT COUNT(*) AS total_claims, COUNT(*) FILTER (WHERE claim_status = 'Open') AS open_claims,
       COUNT(*) FILTER (WHERE fraud_flag = 'Y') AS fraud_claims,
       COUNT(*) FILTER (WHERE cat_event_name IS NOT NULL) AS cat_claims,
       AVG(close_date - fnol_date) AS avg_settlement_days
FROM silver_claims""")

POLICIES_BY_LINE_SQL = _with_silver("SELECT line_of_business, COUNT(*) AS policy_count FROM silver_policy GROUP BY 1")
POLICIES_BY_STATUS_SQL = _with_silver("SELECT policy_status, COUNT(*) AS policy_count FROM silver_policy GROUP BY 1")
PREMIUM_BY_STATE_SQL = _with_silver(
    "SELECT risk_state, CAST(SUM(annual_premium) AS DECIMAL(25,2)) AS total_premium, COUNT(*) AS policy_count "
    "FROM silver_policy GROUP BY 1"
)
CLAIMS_BY_STATUS_SQL = _with_silver("SELECT claim_status, COUNT(*) AS claim_count FROM silver_claims GROUP BY 1")
CLAIMS_BY_MONTH_SQL = _with_silver(
    "SELECT CAST(DATE_TRUNC('month', loss_date) AS DATE) AS loss_month, COUNT(*) AS claim_count FROM silver_claims GROUP BY 1"
)
CLAIMS_BY_PERIL_SQL = _with_silver("SELECT peril_type, COUNT(*) AS claim_count FROM silver_claims GROUP BY 1")
FRAUD_CAT_BY_STATUS_SQL = _with_silver("""
SELECT claim_status, COUNT(*) FILTER (WHERE fraud_flag = 'Y') AS fraud_claims,
       COUNT(*) FILTER (WHERE cat_event_name IS NOT NULL) AS cat_claims
FROM silver_claims GROUP BY 1""")


AGE_BUCKETS = [(30, "0-30"), (90, "31-90"), (180, "91-180"), (365, "181-365")]


def open_claim_aging(claims: DataFrame, as_of) -> DataFrame:
    """Open claims and their reserves by days since first notice, as of a date.

    Buckets are 0-30, 31-90, 91-180, 181-365 and 366+ days; claims without a
    first-notice date fall in ``unknown``.
    """
    age = F.datediff(F.lit(as_of), F.col("fnol_date"))
    bucket = F.when(age.isNull(), F.lit("unknown"))
    for upper, name in AGE_BUCKETS:
        bucket = bucket.when(age <= upper, F.lit(name))
    bucket = bucket.otherwise(F.lit("366+"))
    return (
        claims.where(F.col("claim_status").isin(OPEN_STATUSES))
        .groupBy(bucket.alias("age_bucket"))
        .agg(
            F.count(F.lit(1)).alias("open_claims"),
            F.sum(F.coalesce("reserve_amount", F.lit(0))).cast(SUM_MONEY).alias("open_reserve"),
        )
    )


OPEN_CLAIM_AGING_SQL = _with_silver("""
SELECT CASE WHEN fnol_date IS NULL THEN 'unknown'
            WHEN DATE '2025-02-01' - fnol_date <= 30 THEN '0-30'
            WHEN DATE '2025-02-01' - fnol_date <= 90 THEN '31-90'
            WHEN DATE '2025-02-01' - fnol_date <= 180 THEN '91-180'
            WHEN DATE '2025-02-01' - fnol_date <= 365 THEN '181-365' ELSE '366+' END AS age_bucket,
       COUNT(*) AS open_claims, CAST(SUM(COALESCE(reserve_amount, 0)) AS DECIMAL(25,2)) AS open_reserve
FROM silver_claims WHERE claim_status IN ('Open', 'Pending', 'Reopened') GROUP BY 1""")
