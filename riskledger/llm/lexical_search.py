"""Ranked lexical search with bit-sliced signatures.

Every document has a Bloom signature of its terms.  Signatures of documents
of similar length form a block, stored by bit: one slice holds one bit of all
documents of the block.  Combining the slices of a term gives a bitmap of the
documents that may contain it; the bitmap can hold too many documents, never
too few.  A term that occurs at least 2, 4 or 8 times is also entered under
that count, so the bitmaps limit how often it occurs.

Adding up, over a query's terms, the most that each bitmap allows gives an
upper bound of every document's score.  The documents with the highest
bounds are scored exactly first; then all others whose bound reaches the
score of the last one that would be returned.  So the result is that of
scoring every document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskledger.llm.tables import read, stored

#: Queries answered in one pass over the documents; more are answered in turns.
QUERIES = 5000
#: Query terms whose bitmaps are spread out at a time.
TERMS_AT_ONCE = 4096
#: Documents of one block, and bits of a whole block at most.
BLOCK_DOCS, BLOCK_BITS = 1024, 1 << 25
#: Bits set per entry, and bits of a signature per entry at least.
HASHES, BITS_PER_ENTRY = 3, 8
#: Occurrences under which a term is entered, and the most that the next entry's absence leaves.
COUNTS = (1, 2, 4, 8)
#: Candidates up to this number are sent to all tasks; more are joined by a shuffle.
SENT_CANDIDATES = 500_000

#: A-Z in lower case; ASCII signs other than letters and digits separate terms.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_COUNT_SEEDS = np.array([0, 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of letters, digits and all signs beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_FOLDED).split()


def places(term_hashes: np.ndarray, bits: int) -> np.ndarray:
    """``HASHES`` bit numbers per entry, for signatures of ``bits`` bits, a power of two."""
    width = np.uint64(bits - 1)
    return np.stack([(term_hashes >> np.uint64(21 * i)) & width for i in range(HASHES)], axis=-1).astype(np.int64)


def entries(hashes: np.ndarray, count: int) -> np.ndarray:
    """The hashes under which terms are entered that occur ``COUNTS[count]`` times or more."""
    mixed = hashes ^ _COUNT_SEEDS[count]
    return mixed * np.uint64(0xD6E8FEB86659FD93) if count else mixed


@dataclass
class Queries:
    """A list of queries: their ids, and every query's distinct terms with how often it has them.

    Terms are numbers in ``vocabulary``; those of query q stand from ``starts[q]`` to ``starts[q + 1]``.
    ``weights`` belongs to the vocabulary and depends, like the last two numbers, on the documents."""

    ids: list[int | None]
    vocabulary: list[bytes]
    starts: np.ndarray
    term: np.ndarray
    times: np.ndarray
    weights: np.ndarray
    documents: int = 0
    total_terms: int = 0


def prepare_queries(rows: list) -> Queries:
    """Queries from rows of (item_id, text)."""
    numbers: dict[bytes, int] = {}
    found = [[(numbers.setdefault(t, len(numbers)), n) for t, n in Counter(terms(row["text"])).items()] for row in rows]
    term, times = (np.array([pair[i] for pairs in found for pair in pairs], np.int64) for i in range(2))
    return Queries([row["item_id"] for row in rows], list(numbers), np.cumsum([0, *map(len, found)]), term, times, np.zeros(len(numbers), np.int64))


def length_penalty(sizes: np.ndarray, documents: int, total_terms: int) -> np.ndarray:
    """What a document's length adds to the divisor of its term frequencies, in hundredths."""
    return 75 + 25 * sizes * documents // max(total_terms, 1)


def index_blocks(docs: DataFrame, vocabulary: set[bytes]) -> DataFrame:
    """The signatures of all documents, and how many documents hold each term of ``vocabulary``.

    Rows are blocks (doc_ids, sizes, bits, slices) or counts (term, holders).
    Documents without terms are in no block.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = pa.schema([
        ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("bits", pa.int64()), ("slices", pa.binary()),
        ("term", pa.binary()), ("holders", pa.int64()),
    ])

    def block(bits: int, members: list[tuple]) -> pa.RecordBatch:
        rows = np.zeros((bits, -(-len(members) // 8) * 8), bool)
        for i, (_, _, set_bits) in enumerate(members):
            rows[set_bits, i] = True
        one = {"doc_ids": [m[0] for m in members], "sizes": [m[1] for m in members], "bits": bits, "slices": np.packbits(rows, axis=1).tobytes()}
        return pa.RecordBatch.from_pylist([one], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_blocks: dict[int, list[tuple]] = {}
        holders: Counter[bytes] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                counts = Counter(found := terms(text.as_py()))
                if not found:
                    continue
                holders.update(shared.value & counts.keys())
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, counts), np.uint64, len(counts))
                times = np.fromiter(counts.values(), np.int64, len(counts))
                entered = np.concatenate([entries(hashes[times >= n], i) for i, n in enumerate(COUNTS)])
                bits = 1 << max(9, (BITS_PER_ENTRY * len(entered) - 1).bit_length())
                members = open_blocks.setdefault(bits, [])
                members.append((doc_id, len(found), places(entered, bits).ravel()))
                if len(members) >= min(BLOCK_DOCS, max(8, BLOCK_BITS // bits)):
                    yield block(bits, open_blocks.pop(bits))
        for bits, members in open_blocks.items():
            yield block(bits, members)
        yield pa.RecordBatch.from_pylist([{"term": t, "holders": n} for t, n in holders.items()], schema)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_ids array<long>, sizes array<long>, bits long, slices binary, term binary, holders long"
    )


def upper_bounds(block: dict, queries: Queries, hashes: np.ndarray) -> np.ndarray:
    """The most that each document of a block can score for each query."""
    count = len(block["doc_ids"])
    slices = np.frombuffer(block["slices"], np.uint8).reshape(block["bits"], -1)
    penalty = 12.0 * length_penalty(np.array(block["sizes"], np.int64), queries.documents, queries.total_terms)
    bounds = np.zeros((len(queries.ids), count))
    owner = np.repeat(np.arange(len(queries.ids)), np.diff(queries.starts))
    weights = (queries.times * queries.weights[queries.term]).astype(np.float32)
    left, before = np.flatnonzero(queries.weights > 0), np.zeros(count)
    for i, times in enumerate(COUNTS):
        bitmaps = np.bitwise_and.reduce(slices[places(entries(hashes[left], i), block["bits"])], axis=1)
        left, bitmaps = left[bitmaps.any(axis=1)], bitmaps[bitmaps.any(axis=1)]
        # What a term adds that occurs as often as the next bitmap leaves open: 1, 3, 7 or any number of times.
        most = 1e9 * (2 * times - 1) / (1000 * (2 * times - 1) + penalty) if times < COUNTS[-1] else np.full(count, 1e6)
        row = np.full(len(hashes), -1)
        row[left] = np.arange(len(left))
        hits = np.flatnonzero(row[queries.term] >= 0)
        for start in range(0, len(hits), TERMS_AT_ONCE):
            part = hits[start : start + TERMS_AT_ONCE]
            first = np.flatnonzero(np.append(True, np.diff(owner[part]) > 0))
            present = np.unpackbits(bitmaps[row[queries.term[part]]], axis=1, count=count) * weights[part, None]
            bounds[owner[part[first]]] += np.add.reduceat(present, first, axis=0) * (most - before)
        before = most
    # Rounding must not take a bound below the score.
    return bounds * (1 + 1e-5)


def _highest_bounds(blocks: DataFrame, shared: Broadcast[Queries], best: int) -> DataFrame:
    """(query, doc_id) of the documents with the highest upper bounds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, queries.vocabulary), np.uint64, len(queries.vocabulary))
        bounds, ids = np.zeros((len(queries.ids), 0)), np.zeros((len(queries.ids), 0), object)
        for batch in batches:
            for block in batch.to_pylist():
                found = upper_bounds(block, queries, hashes)
                bounds = np.hstack([bounds, found])
                ids = np.hstack([ids, np.broadcast_to(np.array(block["doc_ids"], object), found.shape)])
                top = np.argsort(-bounds, axis=1, kind="stable")[:, :best]
                bounds, ids = np.take_along_axis(bounds, top, 1), np.take_along_axis(ids, top, 1)
        query, place = np.nonzero(bounds)
        columns = [pa.array(query), pa.array(ids[query, place].tolist(), pa.int64()), pa.array(bounds[query, place])]
        yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return _ranked(blocks.mapInArrow(run, "query long, doc_id long, score double"), best)


def _not_excluded(blocks: DataFrame, shared: Broadcast[Queries], least: np.ndarray) -> DataFrame:
    """(query, doc_id) of all documents whose upper bound reaches the query's ``least`` score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, queries.vocabulary), np.uint64, len(queries.vocabulary))
        for batch in batches:
            for block in batch.to_pylist():
                bounds = upper_bounds(block, queries, hashes)
                query, place = np.nonzero((bounds >= least[:, None]) & (bounds > 0))
                ids = pa.array(block["doc_ids"], pa.int64()).take(pa.array(place))
                yield pa.RecordBatch.from_arrays([pa.array(query), ids], ["query", "doc_id"])

    return blocks.mapInArrow(run, "query long, doc_id long")


def _exact_scores(docs: DataFrame, candidates: DataFrame, shared: Broadcast[Queries]) -> DataFrame:
    """(query, doc_id, score) of candidates (query, doc_id), from the whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        for batch in batches:
            found = []
            for doc_id, text, asked in zip(batch["doc_id"].to_pylist(), batch["text"], batch["queries"].to_pylist()):
                counts = Counter(terms(text.as_py()))
                penalty = 12 * int(length_penalty(counts.total(), queries.documents, queries.total_terms))
                for q in asked:
                    pairs = slice(queries.starts[q], queries.starts[q + 1])
                    score = 0
                    for t, n in zip(queries.term[pairs].tolist(), queries.times[pairs].tolist()):
                        if times := counts.get(queries.vocabulary[t]):
                            score += n * int(queries.weights[t]) * (10**9 * times // (1000 * times + penalty))
                    found.append((q, doc_id, score))
            columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    asked = stored(candidates.groupBy("doc_id").agg(F.collect_set("query").alias("queries")), "search-candidates")
    pairs = asked.agg(F.coalesce(F.sum(F.size("queries")), F.lit(0))).first()[0]
    asked = asked.withColumnRenamed("doc_id", "candidate")
    texts = docs.join(F.broadcast(asked) if pairs <= SENT_CANDIDATES else asked, F.col("doc_id").eqNullSafe(F.col("candidate")))
    scores = texts.select("doc_id", "text", "queries").mapInArrow(run, "query long, doc_id long, score long")
    return scores.where("score > 0")


def _ranked(scores: DataFrame, best: int) -> DataFrame:
    """The ``best`` rows of every query with their rank, highest score first, ties to the smaller doc_id."""
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _search(docs: DataFrame, rows: list, best: int) -> DataFrame:
    session = docs.sparkSession
    queries = prepare_queries(rows)
    index = stored(index_blocks(docs, set(queries.vocabulary)), "signatures")
    blocks = index.where("slices IS NOT NULL").select("doc_ids", "sizes", "bits", "slices")
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    queries.documents, queries.total_terms = blocks.agg(F.coalesce(F.sum(F.size("sizes")), F.lit(0)), F.coalesce(F.sum(size), F.lit(0))).first()
    holders = {bytes(r["term"]): r["n"] for r in index.where("term IS NOT NULL").groupBy("term").agg(F.sum("holders").alias("n")).collect()}
    weight = [math.floor(1000 * math.log((2 * queries.documents + 2) / (2 * holders.get(t, 0) + 1))) for t in queries.vocabulary]
    queries.weights = np.array(weight, np.int64)
    shared = session.sparkContext.broadcast(queries)

    first = _ranked(_exact_scores(docs, _highest_bounds(blocks, shared, best), shared), best)
    least = np.zeros(len(rows))
    for row in first.where(F.col("rank") == best).select("query", "score").collect():
        least[row["query"]] = row["score"]
    found = _ranked(_exact_scores(docs, _not_excluded(blocks, shared, least), shared), best)
    ids = session.createDataFrame(list(enumerate(queries.ids)), "query long, item_id long")
    return found.join(ids, "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, best: int = 20) -> DataFrame:
    """The ``best`` documents of every query: (item_id, rank, doc_id, score), ties to the smaller doc_id.

    ``docs`` has the columns doc_id and text, ``queries`` item_id and text.
    Each row of either table counts for itself, also where ids repeat or are
    NULL; a text that is NULL or has no term matches nothing.
    """
    docs, queries = docs.select("doc_id", "text"), stored(queries.select("item_id", "text"), "queries")
    turns = -(-queries.count() // QUERIES)
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for turn in range(turns):
        found = found.union(_search(docs, queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn).collect(), best))
    return found


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that resemble each benchmark item most."""
    return search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
