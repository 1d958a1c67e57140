from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from riskledger.llm import lexical_search as ls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranked(docs: list[tuple], queries: list[tuple], best: int) -> list[tuple]:
    """The result by scoring every document."""
    counted = [(i, c) for i, t in docs if (c := terms(t))]
    n, total = len(counted), sum(c.total() for _, c in counted)
    rows = []
    for item, text in queries:
        scores = []
        for i, c in counted:
            penalty = 12 * (75 + 25 * c.total() * n // total)
            score = 0
            for t, times in terms(text).items():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for _, d in counted) + 1)))
                score += times * weight * (10**9 * c[t] // (1000 * c[t] + penalty))
            if score > 0:
                scores.append((-score, i is None, i))
        rows += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("turns", [1, 3])
def test_search_equals_scoring_everything(spark, turns, monkeypatch):
    draw = random.Random(3)
    words = [f"{a}{b}" for a in ("Lo", "ré", "9", "ÄX") for b in "abcdefgh"]
    docs = [(i, draw.choice([" ", "_", "\n"]).join(draw.choices(words, range(1, 33), k=draw.choice([1, 5, 30, 400])))) for i in range(300)]
    docs += [(i, "copy of a copy of A copy") for i in range(300, 340)] + [(400, None), (401, ""), (402, " .-"), (7, "loa"), (None, "réb Réb")]
    queries = [(i, " ".join(draw.choices(words, k=6))) for i in range(12)] + [(20, "copy COPY of"), (21, None), (22, "?"), (None, "loa"), (20, "réb unknown")]
    monkeypatch.setattr(ls, "QUERIES", -(-len(queries) // turns))
    monkeypatch.setattr(ls, "TERMS_AT_ONCE", 10)
    monkeypatch.setattr(ls, "BLOCK_DOCS", 16)
    found = ls.search(
        spark.createDataFrame([(*d, "x", 0) for d in docs], "doc_id long, text string, queries string, score int").repartition(3),
        spark.createDataFrame([(*q, "x") for q in queries], "item_id long, text string, doc_id string"), 10,
    )
    assert sorted(map(tuple, found.collect()), key=str) == ranked(docs, queries, 10)


def test_many_candidates_are_joined_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(ls, "SENT_CANDIDATES", 0)
    docs = [(i, "a b c"[: i % 6]) for i in range(50)]
    found = ls.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, "c a")], "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == ranked(docs, [(1, "c a")], 20)


def test_empty_tables_give_no_rows(spark):
    some, none = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    assert ls.search(some, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert ls.search(none, some.withColumnRenamed("doc_id", "item_id")).count() == 0
