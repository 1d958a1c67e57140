"""From raw documents to token ids: a corpus pipeline in five stages.

Each stage takes the Parquet copy of what the stage before it kept.  All but
the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm import language, mixture, near_duplicates, quality, tokens
from riskledger.llm.tables import read, stored

#: Documents that resemble no language better than this are rejected.
LEAST_LANGUAGE_SCORE = 0.15
#: Documents less likely of good quality than this are rejected.
LEAST_QUALITY = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those in no language that the corpus has."""
    found = language.predict(language.train(docs), "text")
    return docs.where(found["score"] >= LEAST_LANGUAGE_SCORE)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality model, learned from the labels table, takes for junk."""
    model = quality.train(docs, read(spark, sf_dir, "labels"))
    return docs.where(quality.predict(model, "text") >= LEAST_QUALITY)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group: the one with the smallest doc_id.

    Rows are told apart by a number of their own, so doc_ids may repeat or be
    NULL (those come last).  Documents without words are nobody's duplicates.
    """
    rows = stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    groups = near_duplicates.near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    # Rows with one doc_id are ordered by what they hold, so that it does not matter how they are stored.
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", F.xxhash64("doc"), "row")
    places = rows.select("row", order.alias("place")).join(groups.select(F.col("doc_id").alias("row"), "component_id"), "row")
    kept = places.groupBy("component_id").agg(F.min_by("row", "place").alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops documents so that every source has its target share of words."""
    mix = mixture.mix_sources(mixture.document_sizes(docs)).where("taken")
    copies = mix.groupBy("doc_id", "source").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & F.col("doc.source").eqNullSafe(F.col("source"))
    taken = docs.select(F.struct(*docs.columns).alias("doc")).join(copies, same)
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    ids = tokens.encode(tokens.shared_automaton(spark), "text")
    return docs.select("doc_id", "source", ids.alias("token_ids"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixture", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
