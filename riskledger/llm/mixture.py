"""Mixing sources to target weights by weighted fair queueing.

Every source gets a target number of words.  Its documents stand in a fixed
random order, and each copy of a document gets a virtual finish time: the
words its source has sent up to its end, divided by the source's target.
Sorting all copies by finish time serves every source at its weight at any
point of the sequence, and cutting the sequence at the word budget gives the
mix.

Running totals over a source or over the whole sequence never sit in one
task: they are summed per small bucket, the bucket totals are added up, and
rows only add their place inside their bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskledger.llm.tables import WORD, read, stored

#: Rows that one bucket of a running total holds on average, at most.
BUCKET_ROWS = 16384


def word_count(text: Column | str) -> Column:
    """Number of words in ``text``; 0 for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The words each source is to give: (source, source_size, target).

    ``sizes`` has the columns source and size.  Sources in code point order,
    NULL last, take ``weights`` in turn and share the total size by them.  No
    target exceeds ``max_repeats`` times its source's size; what is cut off
    is shared out among the others by weight.  The one window over all
    sources sees one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(max_repeats))
    # The common level: targets are level * weight, or the cap where that is lower.  With
    # sources in the order in which they reach their caps, the level is what the first
    # uncapped source finds left, per unit of the weight left; later ones find less.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = totals.withColumn("weight", weight).withColumn("cap", cap)
    ranked = ranked.withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(rest),
    )
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    level = F.max(fits).over(everything)
    return ranked.select("source", "source_size", F.least(F.col("cap"), level * F.col("weight")).alias("target"))


def running_total(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str], size: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``size`` up to and including each row, per ``keys``.

    ``bucket`` numbers stretches of the order; rows are windowed per bucket
    and only the bucket totals are windowed per key.
    """
    totals = df.groupBy(*keys, bucket).agg(F.sum(size).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *[F.col(k).alias(f"_{k}") for k in (*keys, bucket)],
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"),
    )
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys] + [F.col(bucket) == F.col(f"_{bucket}")]
    condition = same[0]
    for c in same[1:]:
        condition = condition & c
    inside = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.withColumn("_inside", F.sum(size).over(inside))
        .join(starts, condition, "left")
        .withColumn(out, F.col("_start") + F.col("_inside"))
        .drop("_inside", "_start", *[f"_{k}" for k in (*keys, bucket)])
    )


def mix_sources(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 42
) -> DataFrame:
    """The mix as a sequence of document copies.

    ``sizes`` has the columns doc_id, source and size; any of them may be
    NULL, and rows with one doc_id and source count as one document.
    Returns one row per copy that could be taken: doc_id, source, size,
    source_size, target, copy (from 0), finish (virtual finish time),
    position (words of the sequence up to its end) and taken, true for the
    copies within the budget, which is the total size of all documents.  The
    order is drawn from ``seed`` and doc_id, so reruns agree.  Empty input
    gives an empty mix.
    """
    units = stored(
        sizes.groupBy("doc_id", "source")
        .agg(F.sum(F.coalesce("size", F.lit(0))).alias("size"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "source")),
        "mixture-sizes",
    )
    rows, budget = units.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    bits = max(0, (rows // BUCKET_ROWS).bit_length())
    units = units.withColumn("stretch", F.shiftright("draw", 63 - bits) if bits else F.lit(0).cast("long"))
    queued = running_total(units, ["source"], "stretch", ["draw", "doc_id"], "size", "sent")
    targets = source_targets(units, weights, max_repeats).withColumnRenamed("source", "_source")
    copies = F.coalesce(F.ceil(F.try_divide("target", "source_size")), F.lit(1))
    copies = F.greatest(F.lit(1), F.least(F.lit(max_repeats), copies)).cast("int")
    finish = F.when(F.col("target") > 0, (F.col("copy") * F.col("source_size") + F.col("sent")) / F.col("target"))
    # Documents of a source without words take no room in the sequence: they are spread over it.
    anywhere = F.col("draw") / F.lit(2.0**64) + 0.5
    queued = (
        queued.join(targets, F.col("source").eqNullSafe(F.col("_source")), "left")
        .drop("_source", "stretch")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.coalesce(copies, F.lit(1)) - 1)))
        .withColumn("finish", F.coalesce(finish, anywhere))
        .withColumn("slot", F.floor(F.col("finish") * (1 << bits)).cast("long"))
    )
    ordered = running_total(queued, [], "slot", ["finish", "draw", "copy", "doc_id"], "size", "position")
    return ordered.select(
        "doc_id", "source", "size", "source_size", "target", "copy", "finish", "position",
        (F.col("position") <= F.lit(budget)).alias("taken"),
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size in words) of a documents table."""
    return docs.select("doc_id", "source", word_count("text").alias("size"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes of every document, with its source's size and target.

    Rows with one doc_id and source count as one document.
    """
    mix = mix_sources(document_sizes(read(spark, folder, "documents")))
    return mix.groupBy("doc_id", "source").agg(
        F.first("size").alias("size"),
        F.first("source_size").alias("source_size"),
        F.first("target").alias("target"),
        F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("taken"),
        F.sum(F.col("taken").cast("int")).alias("copies"),
    ).drop("source")
