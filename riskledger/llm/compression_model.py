"""Log-probability of texts by prediction by partial matching.

A text is read as its words with one space between them and an end, byte by
byte.  Every byte is predicted from the up to ``ORDER`` bytes before it,
across word boundaries.  If the training texts never have the byte after the
longest context that they know, an escape is charged and the next shorter
context is asked, without the bytes that the longer one could have given.
Below the empty context all bytes are equally likely.

The counts of all contexts stay in Spark, however many there are.  Contexts
of up to ``SHARED`` bytes are few at any corpus size and go to every task;
longer ones are dealt out by their last ``SHARED`` + 1 bytes, so that a task
has all the longer and shorter forms that it needs.  As a prediction depends
on ``ORDER`` + 1 bytes only, it is made once for each such run of bytes.
Frequent runs (a fixed share of all bytes, so a bounded number) are looked up
where the texts are, all others by a join.

Word frequencies give a second, simpler probability to compare with.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.language import held_out
from riskledger.llm.tables import read, stored

ORDER = 5
#: Contexts of up to so many bytes are shared by all tasks.
SHARED = 2
#: A word is frequent if it makes up one part in so many of the tokens.
FREQUENT = 250_000
#: A run of bytes is frequent if it makes up one part in so many of all bytes.
FREQUENT_RUN = 10_000_000
#: Distinct words or runs that a task counts before it passes the counts on.
COUNTED = 500_000
#: Bytes, or runs, that a task works on at a time.
PIECE = 1 << 20

#: Stands before and after every text; no UTF-8 text has this byte.
EDGE = b"\xff"
#: The token that ends a text; no word contains white space.
END = b"\n"


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def context_pieces(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every byte of every text and its end, in pieces: its run, which is the ``ORDER`` bytes
    before it and itself as one number, and the index of its text."""
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    edge = EDGE * ORDER
    data = np.frombuffer(edge + edge.join(texts) + edge, np.uint8)
    for start in range(0, int(ends[-1]) if texts else 0, PIECE):
        at = np.arange(start, min(start + PIECE, ends[-1]))
        owner = np.searchsorted(ends, at, "right")
        at += owner * (ORDER - 1)
        part = data[at[0] : at[-1] + ORDER + 1].astype(np.int64)
        runs = np.zeros(len(part) - ORDER, np.int64)
        for i in range(ORDER + 1):
            runs = (runs << 8) | part[i : i + len(runs)]
        yield runs[at - at[0]], owner


def contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All of ``context_pieces`` at once."""
    pieces = [(np.zeros(0, np.int64), np.zeros(0, np.int64)), *context_pieces(texts)]
    return np.concatenate([runs for runs, _ in pieces]), np.concatenate([owner for _, owner in pieces])


def _cut(runs: np.ndarray, order: int) -> np.ndarray:
    """The runs with only ``order`` bytes of context."""
    return runs & ((1 << 8 * (order + 1)) - 1)


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the sorted ``known``, and whether they hold what is wanted."""
    if not len(known):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


@dataclass
class ContextTrie:
    """Per order from 0: sorted runs with their log10 probability, and sorted contexts with the
    log10 cost of an escape to the next shorter one."""

    symbols: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    escapes: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)

    def predict(self, runs: np.ndarray) -> np.ndarray:
        """Log10 probability of each run's last byte after those before it."""
        found = np.zeros(len(runs))
        open_ = np.arange(len(runs))
        for order in range(len(self.symbols) - 1, -1, -1):
            now = _cut(runs[open_], order)
            known, logs = self.symbols[order]
            at, hit = _find(known, now)
            found[open_[hit]] += logs[at[hit]]
            open_, now = open_[~hit], now[~hit] >> 8
            known, costs = self.escapes[order]
            at, hit = _find(known, now)
            found[open_[hit]] += costs[at[hit]]
        found[open_] -= np.log10(256)
        return found

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Log10 probability of each text."""
        runs, owner = contexts(texts)
        return np.bincount(owner, self.predict(runs), minlength=len(texts))


def build_trie(runs: np.ndarray, counts: np.ndarray, longest: int = ORDER, shorter: ContextTrie | None = None) -> ContextTrie:
    """The trie of distinct runs and how often each occurred, with contexts of up to ``longest`` bytes.

    Contexts that ``shorter`` has are taken from there.  Half a count of every
    different byte that a context has seen goes to its escape.  As a longer
    context's bytes are a subset of the shorter one's, excluding them only
    changes the shorter one's total, which goes into the longer one's escape.
    """
    trie = ContextTrie(list(shorter.symbols), list(shorter.escapes)) if shorter else ContextTrie()
    for order in range(len(trie.symbols), longest + 1):
        own, place = np.unique(_cut(runs, order), return_inverse=True)
        n = np.bincount(place, counts, minlength=len(own))
        above, group = np.unique(own >> 8, return_inverse=True)
        total = np.bincount(group, n, minlength=len(above))
        kinds = np.bincount(group, minlength=len(above))
        # What the shorter context gives to the bytes that are excluded is free for the others.
        given = np.full(len(own), 1 / 256)
        if order:
            known, logs = trie.symbols[-1]
            given = 10 ** logs[_find(known, _cut(own, order - 1))[0]] if len(own) else given
        free = 1 - np.bincount(group, given, minlength=len(above))
        trie.symbols.append((own, np.log10((n - 0.5) / total[group])))
        trie.escapes.append((above, np.log10(0.5 * kinds / total) - np.log10(np.maximum(free, 1e-15))))
    return trie


def count_words(docs: DataFrame, learns: Column) -> DataFrame:
    """(word, known): every distinct token of ``docs``, and how often the training texts have it.

    Tasks add up their own counts before anything is shuffled.
    """

    def run(batches):
        known: Counter[bytes] = Counter()

        def out():
            return pa.RecordBatch.from_pydict({"word": pa.array(list(known), pa.binary()), "known": pa.array(list(known.values()), pa.int64())})

        for batch in batches:
            for text, learned in zip(batch["text"].to_pylist(), batch["learns"].to_pylist()):
                words = [*tokens(text), END]
                known.update(words if learned else dict.fromkeys(words, 0))
            if len(known) > COUNTED:
                yield out()
                known.clear()
        yield out()

    counted = docs.select("text", learns.alias("learns")).mapInArrow(run, "word binary, known long")
    return counted.groupBy("word").agg(F.sum("known").alias("known"))


def _added(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Sums the counts of equal runs."""
    runs, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return runs, *(np.bincount(place, np.concatenate(c), minlength=len(runs)).astype(np.int64) for c in list(zip(*parts))[1:])


def count_runs(docs: DataFrame, learns: Column) -> DataFrame:
    """(run, seen, known): every distinct run, and how often all and the training texts have it."""

    def run(batches):
        held, size = [], 0
        for batch in batches:
            learned = np.array(batch["learns"].to_pylist(), bool)
            for runs, owner in context_pieces([b" ".join(tokens(t)) for t in batch["text"].to_pylist()]):
                # The lowest bit tells training texts apart.
                marked, times = np.unique((runs << 1) | learned[owner], return_counts=True)
                held.append((marked >> 1, times, times * (marked & 1)))
                size += len(marked)
                if size > 4 * COUNTED:
                    held = [_added(held)]
                    size = len(held[0][0])
                    if size > COUNTED:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, held[0])), ["run", "seen", "known"])
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, _added(held))), ["run", "seen", "known"])

    counted = docs.select("text", learns.alias("learns")).mapInArrow(run, "run long, seen long, known long")
    return counted.groupBy("run").agg(F.sum("seen").alias("seen"), F.sum("known").alias("known"))


def _whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of sorted batches, joined to pieces that do not part rows with an equal first column."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        held.append([c.to_numpy() for c in batch.columns])
        if sum(len(h[0]) for h in held) >= PIECE and held[0][0][0] != held[-1][0][-1]:
            columns = [np.concatenate(c) for c in zip(*held)]
            end = np.searchsorted(columns[0], columns[0][-1])
            yield [c[:end] for c in columns]
            held = [[c[end:] for c in columns]]
    if held:
        yield [np.concatenate(c) for c in zip(*held)]


def predict_runs(counted: DataFrame) -> DataFrame:
    """(run, seen, score): the log10 probability of every counted run's last byte after those before it."""
    low = counted.where("known > 0").groupBy(F.col("run").bitwiseAND(F.lit((1 << 8 * (SHARED + 1)) - 1)).alias("run")).agg(F.sum("known").alias("known")).toPandas()
    shared: Broadcast[ContextTrie] = counted.sparkSession.sparkContext.broadcast(
        build_trie(low["run"].to_numpy(np.int64), low["known"].to_numpy(float), SHARED)
    )

    def run(batches):
        for _, runs, seen, known in _whole_groups(b for b in batches if b.num_rows):
            trained = known > 0
            trie = build_trie(runs[trained], known[trained].astype(float), ORDER, shared.value)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (runs, seen, trie.predict(runs)))), ["run", "seen", "score"])

    ending = F.shiftright("run", 8).bitwiseAND(F.lit((1 << 8 * (SHARED + 1)) - 1)).alias("ending")
    dealt = counted.select(ending, "run", "seen", "known").repartition("ending").sortWithinPartitions("ending")
    return dealt.mapInArrow(run, "run long, seen long, score double")


def text_log_probability(docs: DataFrame, learns: Column) -> DataFrame:
    """Scores all texts with a model of those that ``learns`` marks.

    Returns per row doc_id, n_tokens (words and one end), n_known (tokens
    that the training texts have), train_tokens, base_score (log10
    probability under smoothed word frequencies) and score (log10 probability
    of all bytes under the context model).  Each row is scored for itself,
    also where doc_ids repeat or are NULL.  A NULL text is an empty one.
    """
    context = docs.sparkSession.sparkContext
    learns = F.coalesce(learns, F.lit(False))
    words = stored(count_words(docs, learns), "word-counts")
    n, kinds = words.agg(F.coalesce(F.sum("known"), F.lit(0)), F.count(F.when(F.col("known") > 0, 1))).first()
    words = words.withColumn("base", F.log10((F.col("known") + 0.5) / F.lit(n + 0.5 * (kinds + 1))))
    common = F.col("known") * FREQUENT >= max(n, 1)
    head = words.where(common).toPandas()
    frequent_words = context.broadcast((dict(zip(map(bytes, head["word"]), range(1, len(head) + 1))), np.append(0.0, head["base"].to_numpy(float))))

    runs = stored(predict_runs(stored(count_runs(docs, learns), "context-counts")), "context-scores")
    size = runs.agg(F.coalesce(F.sum("seen"), F.lit(0))).first()[0]
    often = F.col("seen") * FREQUENT_RUN >= size
    head = runs.where(often).select("run", "score").toPandas().sort_values("run")
    frequent_runs = context.broadcast((head["run"].to_numpy(np.int64), head["score"].to_numpy(float)))

    def score_runs(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
        """Each text's score from its frequent runs, and its other runs with how often it has them."""
        known, logs = frequent_runs.value
        summed, rare = np.zeros(len(texts)), [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for found, owner in context_pieces(texts):
            at, hit = _find(known, found)
            if len(known):
                summed += np.bincount(owner, np.where(hit, logs[at], 0), minlength=len(texts))
            rare.append((owner[~hit], found[~hit]))
        owner, found = (np.concatenate(c) for c in zip(*rare))
        order = np.lexsort((found, owner))
        owner, found = owner[order], found[order]
        first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (found[1:] != found[:-1]))[: len(owner)])
        times = np.diff(np.append(first, len(owner)))
        offsets = np.searchsorted(owner[first], np.arange(len(texts) + 1)).astype(np.int32)
        return summed, pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(found[first]), pa.array(times)], ["item", "times"]))

    def run(batches):
        places, table = frequent_words.value
        for batch in batches:
            docs_, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            for start in range(0, len(texts), 512):
                sizes, known, base, rare, plain = [], [], [], [], []
                for text in texts[start : start + 512]:
                    found = tokens(text)
                    plain.append(b" ".join(found))
                    found.append(END)
                    at = np.fromiter(map(places.get, found, repeat(0)), np.int64, len(found))
                    sizes.append(len(found))
                    known.append(int((at > 0).sum()))
                    base.append(table[at].sum())
                    rare.append(Counter([found[i] for i in np.flatnonzero(at == 0)]))
                offsets = pa.array(np.cumsum([0, *map(len, rare)]), pa.int32())
                pairs = [pa.array(list(chain.from_iterable(rare)), pa.binary()), pa.array(list(chain.from_iterable(r.values() for r in rare)), pa.int64())]
                score, rare_runs = score_runs(plain)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(docs_[start : start + 512], pa.int64()), pa.array(sizes, pa.int64()), pa.array(known, pa.int64()),
                        pa.array(base, pa.float64()), pa.array(score),
                        pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(pairs, ["item", "times"])), rare_runs,
                    ],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score", "words", "runs"],
                )

    schema = (
        "doc_id long, n_tokens long, n_known long, base_score double, score double, "
        "words array<struct<item: binary, times: long>>, runs array<struct<item: long, times: long>>"
    )
    # Rows get a number of their own, as doc_ids may repeat or be NULL.
    parts = stored(docs.select("doc_id", "text").mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "text-scores")

    def rest(column: str, table: DataFrame, **sums: Column) -> DataFrame:
        """Per row, sums over the items that were not looked up yet."""
        items = parts.select("row", F.explode(column).alias("r")).select("row", "r.item", "r.times")
        return items.join(table, "item").groupBy("row").agg(*[F.sum(F.col("times") * value).alias(name) for name, value in sums.items()])

    rare_words = rest("words", words.where(~common).withColumnRenamed("word", "item"), rest_known=(F.col("known") > 0).cast("long"), rest_base=F.col("base"))
    rare_runs = rest("runs", runs.where(~often).select(F.col("run").alias("item"), "score"), rest_score=F.col("score"))
    return parts.drop("words", "runs").join(rare_words, "row", "left").join(rare_runs, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rest_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rest_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("rest_score", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document; a fifth of them is held out of training."""
    docs = read(spark, folder, "documents")
    kept_back = F.coalesce(held_out(5, 1), F.lit(False))
    scores = text_log_probability(docs, ~kept_back)
    return scores.select("doc_id", kept_back.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
