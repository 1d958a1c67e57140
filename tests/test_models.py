"""Learned scores: shape of the output and hold-out quality on sf0.01."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskledger.plans import models, silver
from riskledger.sources.raw import RawSources

RUN_DATE = dt.date(2025, 2, 1)


def _silver(spark, folder):
    raw = RawSources(spark, folder)
    return silver.silver_policy(raw.policies(), RUN_DATE), silver.silver_claims(raw.claims(), RUN_DATE)


def test_fraud_scores(spark, sf001):
    policies, claims = _silver(spark, sf001)
    scores, auc = models.fraud_scores(claims, policies)
    assert auc >= 0.70
    out = scores.agg(F.count(F.lit(1)), F.count_distinct("claim_id"), F.min("fraud_score"), F.max("fraud_score")).first()
    assert out[0] == out[1] == claims.count() and 0.0 <= out[2] <= out[3] <= 1.0


def test_settlement_forecasts(spark, sf001):
    _, claims = _silver(spark, sf001)
    forecasts, mdape = models.settlement_forecasts(claims)
    assert mdape <= 0.20
    open_ids = claims.where(F.col("claim_status").isin("Open", "Pending", "Reopened")).select("claim_id")
    assert forecasts.count() == open_ids.count() == forecasts.join(open_ids, "claim_id").count()
    assert forecasts.where((F.col("predicted_settlement") < 0) | F.col("predicted_settlement").isNull()).count() == 0
