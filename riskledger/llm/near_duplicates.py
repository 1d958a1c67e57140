"""Near-duplicate groups: similarity sketches, banding and exact verification.

A document is the set of hashes of its word shingles.  Its sketch is filled
by rounds of hashed bin placement: in each of the first ``COORDINATES``
rounds every shingle falls into one random bin, in round ``COORDINATES + i``
every shingle falls into bin ``i``, and a bin keeps the smallest hash of the
first round that reached it.  So every coordinate fills, and equal
coordinates estimate the Jaccard similarity with the concentration of
independent samples, in time nearly linear in the set.

Bands of ``ROWS`` coordinates are the bucket keys.  At a similarity of 0.8
two documents share no bucket with a probability below one in a million.
Documents with equal sets count once.

Every document is compared with the most typical one of each of its buckets,
the hub, which takes a number of pairs linear in the documents.  Two documents
that met the same hub and are still apart need no comparison of their own
unless they differ from the hub in the same way: their distance is the sum
of their distances from the hub, less twice the differences they share.  So
an index of differences, rarest first, finds the pairs that can still be
links, also among thousands of documents that resemble each other just too
little.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.components import connected_components
from riskledger.llm.tables import pieces, read, sent_if_small, stored

BANDS, ROWS = 48, 6
COORDINATES = BANDS * ROWS
#: Hashes placed at a time.
PLACED = 2048

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SEEDS = _mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64) * _ODD)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, A-Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(tokens))
    count = len(tokens) - width + 1
    found = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        found = _mix(found * _ODD + hashes[i : i + count])
    return np.unique(found)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """``COORDINATES`` values of a set that is not empty."""
    filled = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    step = max(1, PLACED // len(shingles))
    for first in range(0, COORDINATES, step):
        rounds = np.arange(first, min(first + step, COORDINATES))
        hashes = _mix(shingles[None, :] ^ _SEEDS[rounds][:, None])
        bins = ((hashes & _LOW) * np.uint64(COORDINATES)) >> _SHIFT
        values = (rounds.astype(np.uint64)[:, None] << np.uint64(48)) | (hashes >> np.uint64(16))
        np.minimum.at(filled, bins.ravel().astype(np.int64), values.ravel())
        if filled.max() < np.iinfo(np.uint64).max:
            return filled
    for i in np.flatnonzero(filled == np.iinfo(np.uint64).max):
        filled[i] = (np.uint64(COORDINATES + i) << np.uint64(48)) | (_mix(shingles ^ _SEEDS[COORDINATES + i]).min() >> np.uint64(16))
    return filled


def bucket_keys(coordinates: np.ndarray) -> np.ndarray:
    """One key per band."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, ROWS).T:
        keys = _mix(keys * _ODD + column)
    return keys.view(np.int64)


def describe(text: Column | str, words: int) -> Column:
    """A struct of the set's size, a digest that equal sets share, and the bucket keys."""

    def run(texts: pa.Array) -> pa.Array:
        sizes, digests, keys = [], [], []
        for text in chain.from_iterable(pieces(texts)):
            found = shingle_set(text, words)
            sizes.append(len(found))
            digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            keys.append(bucket_keys(sketch(found)) if len(found) else None)
        columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["size", "digest", "keys"])

    return F.arrow_udf(run, "size long, digest binary, keys array<long>")(text)


def full_sets(text: Column | str, words: int) -> Column:
    """The whole shingle set as a sorted array."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t, words).view(np.int64) for t in chain.from_iterable(pieces(texts))], pa.list_(pa.int64()))

    return F.arrow_udf(run, "array<long>")(text)


def _linked(distance: Column, sizes: Column, percent: int) -> Column:
    """Whether ``percent`` of the joint shingles are common, from the number of those that are not and the sum of sizes."""
    return (100 + percent) * distance <= (100 - percent) * sizes


def _met_hubs(crowded: DataFrame) -> DataFrame:
    """Pairs (id, hub) of the members of ``crowded`` (id, key, n) buckets and the bucket's hub.

    The hub is the member that meets the most documents over all its
    buckets, the smallest id of several: it is the most typical one, so the
    others differ little from it.
    """
    members = crowded.groupBy("id").agg(F.sum("n").alias("met"), F.collect_list("key").alias("keys"))
    members = stored(members.select("id", "met", F.explode("keys").alias("key")), "crowded-buckets")
    hubs = stored(members.groupBy("key").agg(F.min_by("id", F.struct(-F.col("met"), "id")).alias("hub")), "hubs")
    return members.join(sent_if_small(hubs), "key").where("id != hub").select("id", "hub")


def _compared(meetings: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``meetings`` (id, hub) with both sizes, the shingles that only one of the two has, and whether they are linked."""
    # Every set is written with its hubs, at most one per bucket, so that it moves only to them.
    needed = meetings.union(meetings.select(F.col("hub").alias("id"), F.lit(None))).groupBy("id")
    needed = stored(needed.agg(F.collect_list("hub").alias("hubs"), F.bool_or(F.col("hub").isNull()).alias("is_hub")), "compared-documents")
    texts = texts.join(sent_if_small(needed.select("id")), "id", "left_semi")
    sets = stored(texts.join(needed, "id").select("id", "hubs", "is_hub", full_sets("text", words).alias("set")), "shingle-sets")
    both = sets.select("id", "set", F.explode("hubs").alias("hub")).join(
        sets.where("is_hub").select(F.col("id").alias("hub"), F.col("set").alias("hub_set")), "hub"
    )
    differences = F.concat(F.array_except("set", "hub_set"), F.array_except("hub_set", "set"))
    found = both.select("id", "hub", F.size("set").alias("size"), F.size("hub_set").alias("hub_size"), differences.alias("differences"))
    return found.withColumn("linked", _linked(F.size("differences"), F.col("size") + F.col("hub_size"), percent))


def _confirmed(pairs: DataFrame, met: DataFrame, percent: int) -> DataFrame:
    """The links among ``pairs`` (a, b, hub), whose sets are known in full by their differences from the hub."""
    sides = [met.select(F.col("id").alias(x), "hub", F.col("size").alias(f"size_{x}"), F.col("differences").alias(f"from_{x}")) for x in "ab"]
    both = pairs.join(sides[0], ["a", "hub"]).join(sides[1], ["b", "hub"])
    distance = F.size("from_a") + F.size("from_b") - 2 * F.size(F.array_intersect("from_a", "from_b"))
    return both.where(_linked(distance, F.col("size_a") + F.col("size_b"), percent)).select("a", "b")


def _pairs_still_apart(met: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, hub) of different groups that may be links although neither is the other's hub.

    ``met`` are the comparisons with hubs.  A pair whose documents share no
    difference from their hub is a link only if both are linked to the hub.
    Of any other link, one document (``far``) is not linked to the hub, and
    the first difference that both share, rarest first, comes early enough
    to leave room for all those that a link needs.
    """
    open_hubs = met.groupBy("hub").agg(F.count(F.lit(1)).alias("n"), F.bool_and("linked").alias("done")).where("n > 1 AND NOT done")
    each = met.join(open_hubs.select("hub"), "hub", "left_semi").select(
        "hub", "id", "size", "hub_size", "linked", F.size("differences").alias("apart"), F.explode("differences").alias("shingle")
    )
    common = each.groupBy("hub", "shingle").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    ranked = each.join(common, ["hub", "shingle"]).groupBy("hub", "id", "size", "hub_size", "linked", "apart").agg(
        F.sort_array(F.collect_list(F.struct("times", "shingle"))).alias("ranked")
    )
    # Differences that no other document has come first and are left out.
    alone = F.col("apart") - F.size("ranked")
    ranked = ranked.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")).withColumn("alone", alone)
    index = stored(
        ranked.select("*", F.posexplode("ranked").alias("at", "one")).select(
            "hub", "id", "size", "hub_size", "linked", "apart", "component", (F.col("alone") + F.col("at")).alias("at"), "one.shingle"
        ),
        "differences",
    )
    early = (100 + percent) * (2 * F.col("at") - F.col("apart")) < (100 - percent) * (F.col("size") - F.col("hub_size"))
    near = index.where(early).alias("near")
    far = index.where(~F.col("linked")).alias("far")
    room = F.least(F.col("near.apart") - F.col("near.at"), F.col("far.apart") - F.col("far.at"))
    distance = F.col("near.apart") + F.col("far.apart") - 2 * room
    may_link = (
        (F.col("near.hub") == F.col("far.hub"))
        & (F.col("near.shingle") == F.col("far.shingle"))
        & (F.col("near.component") != F.col("far.component"))
        & _linked(distance, F.col("near.size") + F.col("far.size"), percent)
    )
    pairs = near.join(far, may_link).select(F.least("near.id", "far.id").alias("a"), F.greatest("near.id", "far.id").alias("b"), "near.hub")
    return pairs.groupBy("a", "b").agg(F.min("hub").alias("hub"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of documents with distinct doc_ids.

    Documents are linked when ``percent`` of their joint shingles are common;
    component_id is the smallest doc_id that links reach.  Texts without
    words are linked with nothing.  Rows with a NULL doc_id are left out.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("id"), "text")
    found = stored(texts.select("id", describe("text", words).alias("d")).select("id", "d.*"), "similarity-sketches")
    # Documents with equal sets are one class, named by its smallest id.
    classes = stored(found.where("size > 0").groupBy("digest", "size").agg(F.min("id").alias("id")), "equal-sets")
    members = found.where("size > 0").join(classes.select("id", "size"), ["id", "size"], "left_semi")
    keys = members.select("id", F.explode("keys").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("id"), F.count(F.lit(1)).alias("n"))
    buckets = stored(buckets.where("n > 1"), "shared-buckets")
    # Most buckets hold two documents, which are known now; the members of the others are looked up.
    crowded = keys.join(sent_if_small(buckets.where("n > 2").select("key", "n")), "key")
    meetings = stored(buckets.where("n = 2").select("id", "hub").union(_met_hubs(crowded)).distinct(), "hub-pairs")

    met = stored(_compared(meetings, texts, words, percent), "hub-comparisons")
    links = met.where("linked").select(F.col("hub").alias("a"), F.col("id").alias("b"))
    rest = stored(_pairs_still_apart(met, connected_components(links), percent), "candidate-pairs")
    more = _confirmed(rest, met, percent)
    groups = connected_components(links.union(more))

    classes = classes.join(groups, "id", "left").select("digest", "size", F.coalesce("component", "id").alias("component_id"))
    return found.join(classes, ["digest", "size"], "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of two words, and the one document each keeps."""
    groups = near_duplicate_groups(read(spark, folder, "documents"), words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
