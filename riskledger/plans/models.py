"""Learned scores: fraud likelihood and settlement forecasts.

Both models train on Spark (MLlib and grouped aggregates), on labelled
claims outside a fixed hold-out: claims whose id ends in 0 or 1 are held out
and only used to report quality.  Scoring is a distributed ``transform``.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.runtime import checkpoint

log = logging.getLogger(__name__)

OPEN_STATUSES = ["Open", "Pending", "Reopened"]


def in_holdout(claim_id: Column | str = "claim_id") -> Column:
    """The fixed hold-out: claim ids ending in 0 or 1."""
    c = F.col(claim_id) if isinstance(claim_id, str) else claim_id
    return F.substring(c, -1, 1).isin("0", "1")


def _peril(c: str = "peril_type") -> Column:
    return F.coalesce(F.lower(F.trim(F.col(c))), F.lit(""))


def claim_features(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Numeric and categorical features of each claim and its policy (fraud flag excluded)."""
    p = policies.select(
        "policy_id",
        F.col("annual_premium").cast("double").alias("annual_premium"),
        F.col("coverage_limit").cast("double").alias("coverage_limit"),
        F.col("deductible").cast("double").alias("deductible"),
        F.col("underwriting_score").cast("double").alias("underwriting_score"),
        F.coalesce("line_of_business", F.lit("")).alias("line_of_business"),
        F.coalesce("policy_status", F.lit("")).alias("policy_status"),
        "effective_date",
    )
    c = claims.select(
        "claim_id",
        "policy_id",
        "fraud_flag",
        _peril().alias("peril"),
        F.coalesce("claim_status", F.lit("")).alias("status"),
        F.col("fnol_lag_days").cast("double").alias("fnol_lag"),
        F.datediff("reported_date", "fnol_date").cast("double").alias("report_lag"),
        F.log1p(F.greatest(F.col("reserve_amount").cast("double"), F.lit(0.0))).alias("log_reserve"),
        F.col("litigation_flag").eqNullSafe("Y").cast("double").alias("litigation"),
        F.col("subrogation_flag").eqNullSafe("Y").cast("double").alias("subrogation"),
        F.col("cat_event_name").isNotNull().cast("double").alias("catastrophe"),
        F.col("is_orphaned_claim").eqNullSafe("Y").cast("double").alias("orphaned"),
        F.month("loss_date").cast("double").alias("loss_month"),
        "loss_date",
        F.col("reserve_amount").cast("double").alias("_reserve"),
    )
    joined = c.join(p, "policy_id", "left")
    return joined.select(
        *[x for x in joined.columns if x not in ("loss_date", "effective_date", "_reserve")],
        F.datediff("loss_date", "effective_date").cast("double").alias("days_in_force"),
        (F.col("_reserve") / F.when(F.col("annual_premium") > 0, F.col("annual_premium"))).alias("reserve_to_premium"),
    )


# Fraud signals: notice long after the loss or dated before it, litigation,
# a very large reserve (log reserve above 10.6, about 40,000), and the peril.
LATE_NOTICE_DAYS = 30
LARGE_LOG_RESERVE = 10.6
PERIL_SMOOTHING = 20.0
FRAUD_FEATURES = ["late_notice", "notice_before_loss", "litigation", "large_reserve", "peril_rate"]


def fraud_indicators(feats: DataFrame) -> DataFrame:
    """Adds the indicator features of the fraud model (missing values count as 0)."""
    return feats.select(
        "*",
        F.coalesce((F.col("fnol_lag") > LATE_NOTICE_DAYS).cast("double"), F.lit(0.0)).alias("late_notice"),
        F.coalesce((F.col("fnol_lag") < 0).cast("double"), F.lit(0.0)).alias("notice_before_loss"),
        F.coalesce((F.col("log_reserve") > LARGE_LOG_RESERVE).cast("double"), F.lit(0.0)).alias("large_reserve"),
    )


def fraud_scores(claims: DataFrame, policies: DataFrame) -> tuple[DataFrame, float]:
    """Scores every claim's fraud likelihood in [0, 1]; returns scores and hold-out AUC.

    A logistic regression over a few strong indicators, plus each peril's
    fraud rate among training claims (smoothed towards the overall rate, so
    rare perils are not over-trusted).  Few parameters keep the model stable
    when labelled fraud is scarce.  Only claims labelled ``Y`` or ``N``
    outside the hold-out train it.
    """
    # The features feed the prior, the peril rates, training, evaluation and scoring:
    # compute them once and cut the lineage (the copy lives in the shared checkpoint folder).
    feats = checkpoint(fraud_indicators(claim_features(claims, policies)))
    labelled = feats.where(F.col("fraud_flag").isin("Y", "N")).withColumn(
        "label", (F.col("fraud_flag") == "Y").cast("double")
    )
    train = labelled.where(~in_holdout())
    holdout = labelled.where(in_holdout())
    # One number reaches the driver: the overall fraud rate of the training claims.
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    rates = train.groupBy("peril").agg(
        ((F.sum("label") + F.lit(PERIL_SMOOTHING * prior)) / (F.count(F.lit(1)) + F.lit(PERIL_SMOOTHING))).alias("peril_rate")
    )

    def with_rate(df: DataFrame) -> DataFrame:
        return df.join(rates, "peril", "left").withColumn("peril_rate", F.coalesce("peril_rate", F.lit(prior)))

    model = Pipeline(stages=[
        VectorAssembler(inputCols=FRAUD_FEATURES, outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=0.05),
    ]).fit(with_rate(train))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(with_rate(holdout))
    )
    log.info("fraud model hold-out AUC %.4f", auc)
    scored = model.transform(with_rate(feats)).select(
        "claim_id", vector_to_array("probability")[1].alias("fraud_score")
    )
    return scored, auc


def settlement_forecasts(claims: DataFrame, seed: int = 7) -> tuple[DataFrame, float]:
    """Forecasts the settlement of each open claim; returns forecasts and hold-out error.

    Settlements track reserves, so the model learns the settlement-to-reserve
    ratio per peril (its median over training claims, a robust estimate) and
    the median settlement for claims without a reserve, falling back to all
    perils where a peril has no training claims.  Error is the median
    absolute percentage error on hold-out claims with a reserve.
    """
    closed = claims.where(
        (F.col("claim_status") == "Closed") & (F.col("settlement_amount") > 0)
    ).select("claim_id", _peril().alias("peril"), F.col("reserve_amount").cast("double").alias("reserve"),
             F.col("settlement_amount").cast("double").alias("settled"))
    train = closed.where(~in_holdout())
    holdout = closed.where(in_holdout())

    ratio = F.when(F.col("reserve") > 0, F.col("settled") / F.col("reserve"))
    by_peril = train.groupBy("peril").agg(
        F.percentile_approx(ratio, 0.5, 10000).alias("ratio"),
        F.percentile_approx("settled", 0.5, 10000).alias("typical"),
    )
    overall = train.agg(
        F.percentile_approx(ratio, 0.5, 10000).alias("all_ratio"),
        F.percentile_approx("settled", 0.5, 10000).alias("all_typical"),
    )

    # Two numbers reach the driver: the fallbacks for perils without training claims.
    all_ratio, all_typical = overall.first()

    def predict(df: DataFrame) -> DataFrame:
        joined = df.join(by_peril, "peril", "left")
        r = F.coalesce(F.col("ratio"), F.lit(all_ratio))
        typical = F.coalesce(F.col("typical"), F.lit(all_typical))
        pred = F.when(F.col("reserve").isNotNull(), F.col("reserve") * r).otherwise(typical)
        return joined.withColumn("predicted_settlement", F.greatest(F.coalesce(pred, F.lit(0.0)), F.lit(0.0)))

    checked = predict(holdout.where(F.col("reserve").isNotNull()))
    ape = F.abs(F.col("predicted_settlement") - F.col("settled")) / F.col("settled")
    mdape = checked.agg(F.percentile_approx(ape, 0.5, 10000)).first()[0]
    log.info("settlement model hold-out MdAPE %.4f", mdape if mdape is not None else float("nan"))
    open_claims = claims.where(F.col("claim_status").isin(OPEN_STATUSES)).select(
        "claim_id", _peril().alias("peril"), F.col("reserve_amount").cast("double").alias("reserve")
    )
    return predict(open_claims).select("claim_id", "predicted_settlement"), mdape
