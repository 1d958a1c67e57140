"""Prefix trie of conversations: which openings they share, and what sharing saves.

Every conversation becomes a path of digests, one per turn, each covering
all turns up to it; equal digests are one node of the trie.  Openings that
many conversations share are cut off the top, so that what hangs below them
falls into subtrees of bounded size.  A task takes whole subtrees: it
enumerates their distinct digests, gives each a slot by a minimal perfect
hash, scatters counts into flat arrays and adds them up along the parents'
slots, deepest nodes first.  The few nodes of the top are finished in the
same way from the sums of the subtrees below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskledger.llm.tables import WORD, stored

#: An opening belongs to the top if more conversations share it than LEAST_SHARED and than one in TOP_SHARE,
#: so the top has no more than TOP_SHARE nodes per depth, at any number of conversations.
LEAST_SHARED = 256
TOP_SHARE = 100_000
#: Turns that a task holds at a time, besides those of one more subtree.
PIECE = 500_000
#: Conversation ids that are joined to one text before they are hashed.
JOINED = 10_000

SIZE = 16
EMPTY_DIGEST = hashlib.sha256().hexdigest()
NODE_COLUMNS = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"

_ODD = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


class SlotTable:
    """A minimal perfect hash: every one of n distinct digests has its own slot from 0 to n - 1.

    Digests that fall on a place of their own get it, the others try again
    on the next level.  The digest of every slot is kept to verify lookups.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.digests = np.zeros_like(digests)
        left, taken = digests, 0
        while len(left):
            size = 2 * len(left)
            place = self._place(left, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            self.levels.append(np.where(alone, np.cumsum(alone) - 1 + taken, -1))
            hit = alone[place]
            self.digests[self.levels[-1][place[hit]]] = left[hit]
            taken += int(alone.sum())
            left = left[~hit]

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] + np.uint64((level + 1) * _ODD % 2**64)) * _MIX
        mixed = ((mixed ^ (mixed >> _HALF)) + digests[:, 1]) * _MIX
        return ((mixed ^ (mixed >> _HALF)) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for one that the table was not built from."""
        found = np.full(len(digests), -1)
        open_ = np.arange(len(digests))
        for level, table in enumerate(self.levels):
            slot = table[self._place(digests[open_], level, len(table))]
            same = (slot >= 0) & (self.digests[slot] == digests[open_]).all(axis=1)
            found[open_[same]] = slot[same]
            open_ = open_[~same]
        return found


def add_up(values: list[np.ndarray], parent: np.ndarray, depth: np.ndarray) -> None:
    """Adds every node's values to its parent's, deepest nodes first; a parent of -1 is none."""
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        for v in values:
            np.add.at(v, parent[level], v[level])


def number_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, position, role, text), numbered from 1 by turn, NULL first; NULL role and text become empty.

    Turns of one number are ordered by role and text.  Rows with a NULL
    conv_id are left out.
    """
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return turns.select("conv_id", F.row_number().over(order).alias("position"), "role", "text")


def prefix_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path, words, depth): digests of all prefixes of a conversation, joined, and the words of each turn."""
    content = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    turn = F.struct("position", F.substring(F.unhex(F.sha2(content, 256)), 1, SIZE).alias("digest"), F.regexp_count("text", F.lit(WORD)).alias("words"))
    # A digest of each turn moves, not its text.
    hashed = turns.select("conv_id", F.when(F.col("position").isNotNull(), turn).alias("turn"))
    ordered = hashed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def chain(conversations: pa.Array) -> pa.Array:
        paths = []
        for digests in conversations.to_pylist():
            last, path = b"", []
            for digest in digests:
                last = hashlib.blake2b(last + digest, digest_size=SIZE).digest()
                path.append(last)
            paths.append(b"".join(path))
        return pa.array(paths, pa.binary())

    return ordered.select(
        "conv_id", F.arrow_udf(chain, "binary")(F.col("turns.digest")).alias("path"), F.col("turns.words").alias("words"), F.size("turns").alias("depth")
    )


def _prefix(path: str, depth: Column) -> Column:
    """The digest of the first ``depth`` turns; empty for 0."""
    return F.when(depth > 0, F.substr(path, (depth - 1) * SIZE + 1, F.lit(SIZE))).otherwise(F.lit(b""))


def shared_openings(paths: DataFrame, more_than: int) -> pd.DataFrame:
    """Nodes that more than ``more_than`` conversations share, and the root: digest, parent, depth, words, n_convs, conv_id."""
    root = paths.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).select(
        F.lit(b"").alias("digest"), F.lit(None).cast("binary").alias("parent"), F.lit(0).alias("depth"), F.lit(0).alias("words"), "n_convs", "conv_id"
    )
    steps = paths.where("depth > 0").select("conv_id", "path", "words", F.explode(F.sequence(F.lit(1), "depth")).alias("at"))
    nodes = steps.select("conv_id", "at", _prefix("path", F.col("at")).alias("digest"), _prefix("path", F.col("at") - 1).alias("parent"), F.element_at("words", F.col("at")).alias("w"))
    shared = nodes.groupBy("digest").agg(
        F.first("parent").alias("parent"), F.first("at").alias("depth"), F.first("w").alias("words"), F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    return root.union(shared.where(F.col("n_convs") > more_than)).toPandas()


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by subtree, joined to pieces of whole subtrees."""
    held: list[pa.RecordBatch] = []
    turns = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        turns += sum(batch["depth"].to_pylist())
        last = batch["subtree"][-1]
        if turns >= PIECE and held[0]["subtree"][0] != last:
            piece = pa.Table.from_batches(held)
            subtrees = piece["subtree"].to_pylist()
            end = subtrees.index(last.as_py())
            yield piece.slice(0, end)
            held = piece.slice(end).combine_chunks().to_batches()
            turns = sum(piece["depth"].slice(end).to_pylist())
    if held:
        yield pa.Table.from_batches(held)


def _digests(joined: bytes) -> np.ndarray:
    return np.frombuffer(joined, np.uint64).reshape(-1, 2)


def subtree_nodes(piece: pa.Table, openings: dict[bytes, int]) -> pa.RecordBatch:
    """The nodes of whole subtrees, with the digest above for those that hang on the top."""
    conv, above = piece["conv_id"].to_numpy(), piece["above"].to_numpy().astype(np.int64)
    paths, words = piece["path"].to_pylist(), piece["words"].to_pylist()
    sizes = piece["depth"].to_numpy().astype(np.int64) - above
    steps = _digests(b"".join(p[a * SIZE :] for p, a in zip(paths, above)))
    step_words = np.concatenate([np.asarray(w[a:], np.int64) for w, a in zip(words, above)])
    owner = np.repeat(np.arange(len(conv)), sizes)
    starts = np.cumsum(sizes) - sizes
    inside = np.arange(len(steps)) - starts[owner]

    ranked = steps[np.lexsort((steps[:, 1], steps[:, 0]))]
    table = SlotTable(ranked[np.append(True, (ranked[1:] != ranked[:-1]).any(axis=1))])
    slot = table.slots(steps)
    count = len(table.digests)
    n_convs = np.bincount(slot, minlength=count)
    smallest = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(smallest, slot, conv[owner])
    parent, depth, text_words = (np.zeros(count, np.int64) for _ in range(3))
    parent[slot] = np.where(inside > 0, np.roll(slot, 1), -1)
    depth[slot], text_words[slot] = above[owner] + inside + 1, step_words

    inner = parent >= 0
    children = np.bincount(parent[inner], minlength=count)
    leaves, saved = (children == 0).astype(np.int64), (n_convs - 1) * text_words
    add_up([leaves, saved], parent, depth)

    hangs_on: list[bytes | None] = [None] * count
    above_conv = np.where(inner, smallest[parent], 0)
    for first, path, a in zip(slot[starts], paths, above.tolist()):
        hangs_on[first] = path[(a - 1) * SIZE : a * SIZE] if a else b""
        above_conv[first] = openings[hangs_on[first]]
    ends = [EMPTY_DIGEST] * count
    last = slot[starts + sizes - 1]
    order = np.lexsort((conv, last))
    for group in np.split(order, np.flatnonzero(np.diff(last[order])) + 1):
        ends[last[group[0]]] = hashlib.sha256(",".join(map(str, conv[group].tolist())).encode()).hexdigest()
    columns = [smallest, depth, above_conv, n_convs.astype(np.int64), children.astype(np.int64), leaves, saved]
    return pa.RecordBatch.from_arrays(
        [*map(pa.array, columns), pa.array(ends, pa.string()), pa.array(hangs_on, pa.binary())],
        [*(c.split()[0] for c in NODE_COLUMNS.split(", ")), "hangs_on"],
    )


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) of conversation ids, (node, conv_id), joined in ascending order.

    Tasks join stretches of ids to texts; one task per node only streams
    those texts through the digest.
    """

    def join(batches):
        node, ids = None, []

        def text():
            return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "first": [ids[0]], "ids": [",".join(map(str, ids))]})

        for batch in batches:
            for n, conv in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
                if ids and (n != node or len(ids) >= JOINED):
                    yield text()
                    ids = []
                node = n
                ids.append(conv)
        if ids:
            yield text()

    def digest(batches):
        node, found = None, None

        def row():
            return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [found.hexdigest()]})

        for batch in batches:
            for n, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if found is not None and n == node:
                    found.update(b",")
                else:
                    if found is not None:
                        yield row()
                    node, found = n, hashlib.sha256()
                found.update(ids.encode())
        if found is not None:
            yield row()

    texts = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(join, "node binary, first long, ids string")
    return texts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def _finish_top(openings: pd.DataFrame, below: pd.DataFrame, ends: pd.DataFrame) -> list[tuple]:
    """Rows of the top's nodes, from the sums of the subtrees that hang on them."""
    place = {bytes(d): i for i, d in enumerate(openings["digest"])}
    parent = np.array([-1 if p is None else place[bytes(p)] for p in openings["parent"]], np.int64)
    depth, n_convs, conv = (openings[c].to_numpy(np.int64) for c in ("depth", "n_convs", "conv_id"))
    children = np.bincount(parent[parent >= 0], minlength=len(openings)).astype(np.int64)
    leaves, saved = np.zeros(len(openings), np.int64), (n_convs - 1) * openings["words"].to_numpy(np.int64)
    at = np.array([place[bytes(d)] for d in below["hangs_on"]], np.int64)
    children[at] += below["roots"].to_numpy(np.int64)
    leaves[at] += below["leaves"].to_numpy(np.int64)
    saved[at] += below["saved"].to_numpy(np.int64)
    leaves[children == 0] = 1
    add_up([leaves, saved], parent, depth)
    hashes = dict(zip(map(bytes, ends["node"]), ends["ends_sha256"]))
    return [
        (int(conv[i]), int(depth[i]), int(conv[parent[i]]) if parent[i] >= 0 else None, int(n_convs[i]), int(children[i]), int(leaves[i]), int(saved[i]), hashes.get(d, EMPTY_DIGEST))
        for d, i in place.items()
    ]


def conversation_trie(turns: DataFrame, least_shared: int = LEAST_SHARED) -> DataFrame:
    """One row per distinct opening of the conversations, with the columns of ``NODE_COLUMNS``.

    ``turns`` has the columns conv_id, position, role and text, as
    :func:`number_turns` gives them; a row with a NULL position stands for
    its conversation alone, which may have no turns.  A node is named by its
    depth and its smallest conversation; the root, at depth 0, has all of
    them.  ``saved_tokens`` counts the words that need no second processing
    when every node of the subtree is processed once, and ``ends_sha256``
    covers the ids of the conversations that end at the node.  No
    conversations give no nodes.
    """
    session = turns.sparkSession
    paths = stored(prefix_paths(turns), "conversation-paths")
    conversations = paths.count()
    if not conversations:
        return session.createDataFrame([], NODE_COLUMNS)
    openings = shared_openings(paths, max(least_shared, conversations // TOP_SHARE))
    top = session.sparkContext.broadcast({bytes(d): int(c) for d, c in zip(openings["digest"], openings["conv_id"])})

    def leave_top(paths: pa.Array) -> pa.Array:
        """How many turns of each conversation belong to the top."""
        depths = []
        for path in paths.to_pylist():
            depth = 0
            while depth * SIZE < len(path) and path[depth * SIZE : (depth + 1) * SIZE] in top.value:
                depth += 1
            depths.append(depth)
        return pa.array(depths, pa.int32())

    def build(batches):
        for piece in _subtrees(batches):
            yield subtree_nodes(piece, top.value)

    placed = paths.withColumn("above", F.arrow_udf(leave_top, "int")("path"))
    lower = placed.where("above < depth").withColumn("subtree", _prefix("path", F.col("above") + 1))
    dealt = lower.repartition("subtree").sortWithinPartitions("subtree")
    nodes = stored(dealt.mapInArrow(build, f"{NODE_COLUMNS}, hangs_on binary"), "subtree-nodes")
    below = nodes.where("hangs_on IS NOT NULL").groupBy("hangs_on").agg(
        F.count(F.lit(1)).alias("roots"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
    )
    ends = end_digests(placed.where("above = depth").select(_prefix("path", F.col("depth")).alias("node"), "conv_id"))
    rows = _finish_top(openings, below.toPandas(), ends.toPandas())
    return nodes.drop("hangs_on").union(session.createDataFrame(rows, NODE_COLUMNS))
