from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from riskledger.llm import prefix_trie as p


def nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """The trie of ``conversations`` by definition."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        children = sum(n[:-1] == node for n in members if n)
        rows.append((min(convs), len(node), parent, len(convs), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("least", [1, 3, 1000])
def test_trie_equals_its_definition(spark, least, monkeypatch):
    monkeypatch.setattr(p, "PIECE", 7)
    draw = random.Random(5)
    # Made-up turns from a few phrases, so that openings repeat; conversation 3 has none.
    phrases = [("user", "hello  there"), ("user", "hello"), ("bot", "hello"), ("", ""), ("use", "rhello"), ("bot", "a b\tc d")]
    made = {c: draw.choices(phrases, [5, 1, 3, 1, 1, 1], k=draw.randrange(1, 6)) for c in range(-4, 40)} | {3: []}
    rows = [(c, i, role or None, text or None) for c, turns in made.items() for i, (role, text) in enumerate(turns, 1)]
    rows += [(c, None, None, "no turn") for c in made]
    turns = spark.createDataFrame(rows, "conv_id long, position int, role string, text string").fillna("", ["role", "text"])
    assert sorted(map(tuple, p.conversation_trie(turns, least).collect()), key=str) == nodes(made)


def test_turns_are_numbered_by_turn_with_unknown_ones_first(spark):
    rows = [(1, 2, "b", "y"), (1, None, None, None), (1, 2, "a", "z"), (None, 1, "a", "x"), (1, 2, "a", "z")]
    found = p.number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, "", ""), (1, 2, "a", "z"), (1, 3, "a", "z"), (1, 4, "b", "y")]


def test_no_conversations_give_no_nodes(spark):
    assert p.conversation_trie(spark.createDataFrame([], "conv_id long, position int, role string, text string")).count() == 0


def test_slots_are_minimal_and_verified():
    digests = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    digests[1, 0] = digests[0, 0]
    table = p.SlotTable(digests)
    assert sorted(table.slots(digests)) == list(range(5000))
    assert (table.slots(digests ^ np.uint64(1)) == -1).all()
