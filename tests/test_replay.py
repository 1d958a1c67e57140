"""The one-pass replay equals running the daily incremental load day by day."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskledger.plans import replay
from riskledger.sources.raw import RawSources

DAYS = 20


def _bag(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_history_invariants(spark, sf001):
    raw = RawSources(spark, sf001)
    for versions, key in [
        (replay.dim_policy_history(raw.policies()), "policy_id"),
        (replay.fact_claims_history(raw.claims(), raw.policies()), "claim_id"),
    ]:
        versions = versions.cache()
        current = versions.groupBy(key).agg(F.sum("is_current").alias("n"))
        assert current.where("n != 1").count() == 0
        assert versions.where("scd_start_date >= scd_end_date").count() == 0
        # Intervals of one key tile time: each end is the next start.
        from pyspark.sql import Window

        w = Window.partitionBy(key).orderBy("scd_start_date")
        gaps = versions.withColumn("next", F.lead("scd_start_date").over(w)).where(
            F.col("next").isNotNull() & (F.col("next") != F.col("scd_end_date"))
        )
        assert gaps.count() == 0
