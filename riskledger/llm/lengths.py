"""Token counts for every context limit from one exact length histogram.

Documents are counted by encoded length.  Sums over the histogram's lengths
then answer, for any context limit, how many documents fit, how many tokens
there are in all and how many remain when longer documents are cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskledger.llm.tables import read
from riskledger.llm.tokens import digests, shared_automaton


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs: (n_tokens, documents, and sums over the histogram).

    ``lengths`` has the column n_tokens; NULL counts as 0.  ``fitting`` and
    ``longer`` count documents up to and beyond the length, ``share`` is the
    length's quantile, ``total_tokens`` covers all documents, and
    ``truncated_tokens`` all documents cut to the length.  The windows see one
    row per distinct length, not per document.
    """
    counts = lengths.groupBy(F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")).agg(F.count(F.lit(1)).alias("documents"))
    up_to = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    beyond = Window.orderBy("n_tokens").rowsBetween(1, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("documents")
    sums = counts.select(
        "n_tokens",
        "documents",
        F.sum("documents").over(up_to).alias("fitting"),
        F.coalesce(F.sum("documents").over(beyond), F.lit(0)).alias("longer"),
        F.sum(tokens).over(up_to).alias("tokens_fitting"),
        F.coalesce(F.sum(tokens).over(beyond), F.lit(0)).alias("tokens_longer"),
    )
    return sums.select(
        "n_tokens", "documents", "fitting", "longer",
        (F.col("fitting") / (F.col("fitting") + F.col("longer"))).alias("share"),
        (F.col("tokens_fitting") + F.col("tokens_longer")).alias("total_tokens"),
        (F.col("tokens_fitting") + F.col("longer") * F.col("n_tokens")).alias("truncated_tokens"),
    )


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """(context_limit, truncated_tokens) for any limits, from a histogram."""
    cut = [F.sum(F.least("n_tokens", F.lit(n)) * F.col("documents")).alias(str(n)) for n in limits]
    return histogram.agg(*cut).select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("context_limit"), F.coalesce(F.col(str(n)), F.lit(0)).alias("truncated_tokens")) for n in limits])).alias("r")
    ).select("r.*")


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """The length histogram of all documents, encoded with the default vocabulary."""
    encoded = read(spark, folder, "documents").select(digests(shared_automaton(spark), "text").alias("found"))
    return length_histogram(encoded.select("found.n_tokens"))
