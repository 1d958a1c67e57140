"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each of ``TABLES`` hash tables cuts ``PROJECTIONS`` random (Gaussian, so
2-stable) projections into slots; the slots together name a bucket.  A query
visits the buckets around it in the order of the estimated chance that a near
neighbour lies there, until the chances add up to ``SUCCESS``.  Candidates of
all tables are merged and ranked by exact distance in double precision.

Equal vectors are stored once, with their smallest ids, so a vector that
fills much of the table is hashed and compared once.  Large buckets are split
into blocks of bounded size, all of which are searched; a query that still
finds too few neighbours visits every bucket.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import erf

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskledger.llm.tables import read, stored

TABLES, PROJECTIONS, SLOTS = 2, 3, 5
#: Width of a slot in standard deviations of a projection.
WIDTH = 1.0
SUCCESS = 0.85
#: Vectors that the projections' spread and the neighbour distance are measured on, at most.
SAMPLE = 2000
#: Vectors and queries that one task compares at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 8192

_erf = np.vectorize(erf, otypes=[float])


@dataclass
class Hashes:
    """Projections of vectors of one dimension; ``near`` is how far a neighbour is, in slots."""

    centre: np.ndarray
    directions: np.ndarray
    near: np.ndarray

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Position of each vector on each projection, counted in slots."""
        return np.clip((vectors - self.centre) @ self.directions + SLOTS / 2, 0, SLOTS - 1e-9)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """One bucket number per table."""
        slots = np.floor(self.places(vectors)).astype(np.int64).reshape(-1, TABLES, PROJECTIONS)
        return (slots * SLOTS ** np.arange(PROJECTIONS)).sum(axis=2) + np.arange(TABLES) * SLOTS**PROJECTIONS

    def probes(self, vector: np.ndarray, filled: np.ndarray, success: float) -> np.ndarray:
        """The filled buckets to visit, likeliest first."""
        edges = (np.arange(SLOTS + 1) - self.places(vector[None])[0][:, None]) / self.near[:, None]
        below = 0.5 * (1 + _erf(edges / np.sqrt(2)))
        below[:, 0], below[:, -1] = 0, 1
        chance = np.diff(below, axis=1)
        visited = []
        for table in range(TABLES):
            own = filled[filled // SLOTS**PROJECTIONS == table]
            likely = np.ones(len(own))
            for i in range(PROJECTIONS):
                likely *= chance[table * PROJECTIONS + i, own // SLOTS**i % SLOTS]
            order = np.argsort(-likely, kind="stable")
            enough = np.searchsorted(np.cumsum(likely[order]), success) + 1
            visited.append(own[order[:enough]])
        return np.concatenate(visited)


def fit(sample: np.ndarray, k: int, seed: int = 11) -> Hashes:
    """Measures the spread of the projections and the usual distance of a ``k``-th neighbour."""
    centre = sample.mean(axis=0)
    directions = np.random.default_rng(seed).normal(size=(sample.shape[1], TABLES * PROJECTIONS))
    directions /= np.maximum(((sample - centre) @ directions).std(axis=0), 1e-12) * WIDTH
    squares = (sample**2).sum(axis=1)
    apart = np.sqrt(np.maximum(squares[:, None] + squares[None] - 2 * sample @ sample.T, 0))
    distance = np.median(np.sort(apart, axis=1)[:, min(k, len(sample) - 1)])
    return Hashes(centre, directions, np.maximum(distance * np.linalg.norm(directions, axis=0), 1e-9) / np.sqrt(sample.shape[1]))


def usable(vector: str) -> Column:
    """True for vectors without NULL or non-finite components that are not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=np.float64)


def _closest(left: pd.DataFrame, right: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of ``right`` for each query of ``left``, with all ties."""
    if not len(left) or not len(right):
        return pd.DataFrame({"query": np.zeros(0, np.int64), "id": np.zeros(0, np.int64), "score": np.zeros(0)})
    asked, vectors = np.stack(left["vector"]).astype(np.float64), np.stack(right["vector"]).astype(np.float64)
    squares, last = (vectors**2).sum(axis=1), min(k, len(vectors)) - 1
    out = []
    for start in range(0, len(asked), 256):
        part = asked[start : start + 256]
        # The matrix product finds who can be among the nearest; their distances are then taken exactly.
        rough = squares - 2 * part @ vectors.T
        limit = np.partition(rough, last, axis=1)[:, last] + 1e-9 * (squares.max() + 1)
        query, near = np.nonzero(rough <= limit[:, None])
        exact = np.sqrt(((vectors[near] - part[query]) ** 2).sum(axis=1))
        ids = left["query"].to_numpy()[start + query]
        out.append(pd.DataFrame({"query": ids, "id": right["id"].to_numpy()[near], "score": exact}))
    return pd.concat(out)


def _search(queries: DataFrame, rows: DataFrame, hashes: Hashes, filled: dict[int, int], success: float, k: int) -> DataFrame:
    """(query, id, score): candidates of every visited bucket, the ``k`` nearest of each block."""
    buckets = np.array(sorted(filled), dtype=np.int64)

    def visit(vectors: pa.Array) -> pa.Array:
        return pa.array([hashes.probes(v, buckets, success) for v in _matrix(vectors)], pa.list_(pa.int64()))

    blocks = F.element_at(F.create_map(*[F.lit(int(x)) for b, n in filled.items() for x in (b, -(-n // BLOCK_VECTORS))]), F.col("bucket"))
    parts = max(1, -(-queries.count() // BLOCK_QUERIES))
    asked = (
        queries.select(F.col("id").alias("query"), "vector", F.explode(F.arrow_udf(visit, "array<long>")("vector")).alias("bucket"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
        .withColumn("part", F.pmod(F.xxhash64("query"), F.lit(parts)).cast("int"))
    )
    held = rows.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    keys = ["bucket", "block", "part"]
    return (
        asked.groupBy(*keys)
        .cogroup(held.groupBy(*keys))
        .applyInPandas(lambda left, right: _closest(left, right, k), "query long, id long, score double")
        .distinct()
    )


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows of each query row.

    ``vectors`` has the columns vec_id (distinct) and embedding; ``queries``
    marks the rows to search for.  Ties go to the smaller vec_id.  NULL, zero
    and not finite vectors take no part.  Vectors of different dimensions are
    no neighbours, so each dimension is searched on its own.
    """
    found = vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
    asks = F.coalesce(queries, F.lit(False))
    sizes = found.groupBy(F.size("embedding").alias("n")).agg(F.bool_or(asks).alias("asks")).where("asks").orderBy("n").collect()
    found = found.select("vec_id", F.transform("embedding", lambda x: x.cast("double") + 0.0).alias("vector"), asks.alias("asks"))
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, [_neighbours_of_one_size(found.where(F.size("vector") == r["n"]), k) for r in sizes] or [empty])


def _neighbours_of_one_size(found: DataFrame, k: int) -> DataFrame:
    """The neighbours among vectors (vec_id, vector, asks) of one dimension, of which at least one asks."""
    # One row per distinct vector, named by its smallest id, with the ids that can be among k neighbours.
    first = Window.partitionBy("vector").orderBy("vec_id")
    held = (
        found.select("vec_id", "vector").withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
        .groupBy("vector").agg(F.min("vec_id").alias("id"), F.sort_array(F.collect_list("vec_id")).alias("members"))
    )
    held = stored(held, "distinct-vectors")
    asking = stored(found.where("asks").select("vec_id", "vector").join(held.select("id", "vector"), "vector").select("vec_id", "id"), "queries")
    sample = held.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()["vector"]
    hashes = fit(np.stack(sample).astype(np.float64), k)

    def name(column: pa.Array) -> pa.Array:
        return pa.array(list(hashes.buckets(_matrix(column))), pa.list_(pa.int64()))

    rows = stored(held.select("id", "vector", F.explode(F.arrow_udf(name, "array<long>")("vector")).alias("bucket")), "buckets")
    # No more buckets than SLOTS ** PROJECTIONS per table.
    filled = {r["bucket"]: r["count"] for r in rows.groupBy("bucket").count().collect()}
    questions = held.join(asking.select("id").distinct(), "id", "left_semi").select("id", "vector")
    near = stored(_search(questions, rows, hashes, filled, SUCCESS, k + 1), "candidates")

    def ranked(candidates: DataFrame) -> DataFrame:
        members = candidates.join(held.select("id", "members"), "id").select(F.col("query").alias("id"), F.explode("members").alias("found"), "score")
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return (
            asking.join(members, "id").where(F.col("found") != F.col("vec_id"))
            .select(F.col("vec_id").alias("query_id"), F.col("found").alias("vec_id"), "score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score")
        )

    best = stored(ranked(near), "neighbours")
    full = best.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("vec_id"))
    short = asking.join(full, "vec_id", "left_anti").select("id").distinct()
    again = _search(questions.join(short, "id", "left_semi"), rows, hashes, filled, 2.0, k + 1)
    rest = ranked(again).join(full.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti")
    return best.join(full.select(F.col("vec_id").alias("query_id")), "query_id", "left_semi").unionByName(rest)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest_neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
