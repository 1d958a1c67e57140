"""The text operators on small rows: brute force, exact round trips, held-out accuracy and odd input."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskledger.llm import (
    components, compression_model, extraction, fingerprints, labelled_pages, language, lengths, mixture, near_duplicates,
    neighbours, quality, tokens,
)

DOCS = "doc_id long, text string, lang string, source string, extra int"


def invented(rng: random.Random, syllables: str, words: int) -> str:
    """A made-up text from a few syllables."""
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, invented(rng, "the an ing er" if i % 2 else "que le eau ion", 60), "en" if i % 2 else "fr", f"s{i % 3}", 1) for i in range(120)]
    rows += [(200, None, "en", "s0", 1), (201, "", None, None, 1), (202, "?! 12", "en", None, 1), (203, "the " * 20000, "en", "s1", 1)]
    rows += [(300 + i, rows[1][1], "en", "s2", 1) for i in range(5)]
    return spark.createDataFrame(rows, DOCS).repartition(4)


def test_languages(spark, docs):
    model = language.train(docs.where("doc_id % 4 != 2"))
    found = {r[0]: r for r in docs.select("doc_id", language.predict(model, "text").alias("p"), "lang").select("doc_id", "p.*", F.col("lang").alias("true")).collect()}
    assert all(found[i].lang == found[i].true for i in range(2, 120, 4))
    assert [found[i].lang for i in (200, 201, 202)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language.train(docs.where("false"))
    assert docs.select(language.predict(nothing, "text")["lang"]).distinct().collect() == [("und",)]


def test_quality(spark, docs):
    rng = random.Random(5)
    rows = [(i, invented(rng, "the an ing er", 80) if i % 2 else "### !! " * rng.randint(5, 60)) for i in range(80)] + [(90, None), (91, "")]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (61, None)], "doc_id long, quality int")
    score = {r[0]: r[1] for r in made.select("doc_id", quality.predict(quality.train(made, labels), "text")).collect()}
    assert all((score[i] >= 0.5) == bool(i % 2) for i in range(62, 80))
    assert score[90] == pytest.approx(score[91]) and 0 <= score[90] <= 1
    untrained = quality.train(made, labels.where("false"))
    assert made.select(quality.predict(untrained, "text").alias("s")).distinct().collect() == [(0.5,)]


def test_quality_learns_from_the_end_of_long_texts(spark):
    """Made-up texts that begin alike; the bad ones turn to junk after 20,000 characters."""
    rng = random.Random(6)
    rows = [(i, invented(rng, "the an ing er", 6000)[:20000] + (invented(rng, "the an ing er", 6000)[:20000] if i % 2 else "### !! " * 2857)) for i in range(80)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    model = quality.train(made, spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int"))
    score = {r[0]: r[1] for r in made.select("doc_id", quality.predict(model, "text")).collect()}
    assert all((score[i] >= 0.5) == bool(i % 2) for i in range(60, 80))


def test_mixture_reaches_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, s, rng.randint(1, 30)) for i, s in enumerate(rng.choices(["a", "b", "c", None], [60, 2, 30, 8], k=4000))]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    total = Counter()
    for _, s, n in rows:
        total[s] += n
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    target, open_ = {}, set(total)
    while True:  # brute force: cap one round at a time
        level = (sum(total.values()) - sum(target.values())) / sum(weights[s] for s in open_)
        over = {s for s in open_ if level * weights[s] > 3 * total[s]}
        if not over:
            break
        target |= {s: 3 * total[s] for s in over}
        open_ -= over
    target |= {s: level * weights[s] for s in open_}
    mix = mixture.mix_sources(sizes)
    taken = {r.source: r for r in mix.groupBy("source").agg(F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("words"), F.max("target").alias("target")).collect()}
    for s in total:
        assert taken[s].target == pytest.approx(target[s]) and abs(taken[s].words - target[s]) <= 60
    assert mix.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    assert sorted(mix.where("taken").select("doc_id", "copy").collect()) == sorted(mixture.mix_sources(sizes.repartition(7)).where("taken").select("doc_id", "copy").collect())
    assert mixture.mix_sources(sizes.where("false")).count() == 0


def test_word_count(spark):
    texts = [" a  b\tc\x0b", None, "", "a\xa0b\x85", "x"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in df.select(mixture.word_count("text")).collect()] == [3, 0, 0, 1, 1]


def test_fingerprints_estimate_overlap(spark):
    words = [f"w{i}" for i in range(3000)]
    a, b = " ".join(words[:2000]), " ".join(words[500:2500])
    df = spark.createDataFrame([(a, b), (a, a), ("", None), ("one two", "one  two"), (a, "")], "a string, b string")
    s = df.select(fingerprints.sketch("a").alias("a"), fingerprints.sketch("b").alias("b"))
    rows = s.select(
        fingerprints.resemblance(F.col("a"), F.col("b")), fingerprints.containment(F.col("a"), F.col("b")), fingerprints.distinct_shingles(F.col("a")),
        fingerprints.as_text(F.col("a")) == fingerprints.as_text(F.col("b")),
    ).collect()
    assert rows[0][0] == pytest.approx(0.6, abs=0.13) and rows[0][1] == pytest.approx(0.75, abs=0.2) and rows[0][2] == pytest.approx(1996, rel=0.3)
    assert [r[0] for r in rows[1:]] == [1, 1, 1, 0] and [r[3] for r in rows] == [False, True, True, True, False]
    parts = spark.createDataFrame([(1, " ".join(words[i : i + 204])) for i in range(0, 2000, 200)], "k int, text string").select("k", fingerprints.sketch("text").alias("s"))
    merged = fingerprints.merge_groups(parts, ["k"], "s").first()["sketch"]
    assert merged == spark.createDataFrame([(" ".join(words[:2004]),)], "t string").select(fingerprints.sketch("t")).first()[0]


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [list(map(float, v)) for v in rng.normal(size=(300, 8)).astype(np.float32)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(300 + i, vectors[0]) for i in range(20)]
    rows += [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] * 8), (404, [1.0, 2.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=5).collect()
    hits = 0
    kept = dict(rows[:320])
    for query in range(0, 320, 20):
        best = sorted((math.dist(kept[query], v), i) for i, v in kept.items() if i != query)[:5]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5]
        assert all(r[2] == pytest.approx(math.dist(kept[query], kept[r[1]])) for r in own)
        hits += len({i for _, i in best} & {r[1] for r in own})
        if query in (0, 300):
            assert [r[1] for r in own] == [i for _, i in best]
    assert hits >= 0.9 * 16 * 5 and len(found) == 80


def test_neighbours_of_every_dimension(spark):
    rows = [(i, [float(i), 1.0, 2.0]) for i in range(8)] + [(10 + i, [float(i * i), 1.0]) for i in range(4)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id").isin(0, 10), k=2)
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found.collect()) == [(0, 1, 1, 1.0), (0, 2, 2, 2.0), (10, 1, 11, 1.0), (10, 2, 12, 4.0)]


def test_length_histogram(spark):
    sizes = [0, 3, 3, 10, None]
    rows = {r.n_tokens: r for r in lengths.length_histogram(spark.createDataFrame([(n,) for n in sizes], "n_tokens int")).collect()}
    assert (rows[3].documents, rows[3].fitting, rows[3].longer, rows[3].total_tokens, rows[3].truncated_tokens) == (2, 4, 1, 16, 9)


def test_encoding_equals_the_library(spark):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(tokens.default_vocabulary())
    rng = random.Random(2)
    letters = "abcdethethean  '' 019.,!#&-_ÄßéñΣσς中国İ\x1c\x85\xa0́\n\t🎉<|>"
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 50))) for _ in range(1500)]
    texts += ["", "<|endoftext|>a<|startoftext|>", "a" * 5000, "it's WE'LL don't", *("a" * n for n in range(1, 40))]
    shared = tokens.shared_automaton(spark)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(-1, None)], "i long, text string")
    ids = df.select("i", tokens.encode(shared, "text").alias("ids"))
    rows = {r.i: r for r in ids.select("i", "ids", tokens.decode(shared, "ids").alias("text")).collect()}
    for i, text in enumerate(texts):
        expected = library.encode(text, add_special_tokens=False).ids
        assert rows[i].ids == expected and rows[i].text == library.decode(expected, skip_special_tokens=False)
    assert rows[-1].ids == [] and os.path.exists(tokens.default_vocabulary())


def test_extraction():
    model = extraction.default_field()
    rng = random.Random(77)
    wrong = total = 0
    for _ in range(200):
        page, wanted = labelled_pages.labelled_page(rng)
        blocks = extraction.leaf_blocks(page)
        wrong += sum((b.text in wanted) != bool(label) for b, label in zip(blocks, model.label(blocks)))
        total += len(blocks)
    assert wrong <= 0.02 * total
    page = "<nav><a href=x>Home</a></nav><article><h1>A &amp; b</h1><p><b>One\n two.<br><p>Three four five.</p><script>x='</p>'</script></article><footer>&copy; me</footer>"
    assert extraction.main_text(model, page) == "A & b\n\nOne two.\n\nThree four five."
    assert [extraction.main_text(model, p) for p in (None, "", "<", "<p")] == ["", "", "<", ""]


@pytest.mark.parametrize(("edits", "others"), [(9, 400), (12, 6)])
def test_near_duplicates_match_brute_force(spark, edits, others):
    """Copies with up to ``edits`` words replaced, at the limit of similarity; few other words make them share edits."""
    rng = random.Random(9)
    base = [f"w{rng.randint(0, 400)}" for _ in range(60)]
    texts: list[str | None] = [None, "", " ", "One", "one", "one two", "One  TWO"]
    for _ in range(150):
        copy = list(base)
        for _ in range(rng.randint(0, edits)):
            copy[rng.randrange(60)] = f"w{rng.randint(0, others)}"
        texts.append(" ".join(copy))
    texts += [" ".join(base)] * 20
    sets = [{tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if (w := (t or "").lower().split()) else set() for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = near_duplicates.near_duplicate_groups(df, words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert near_duplicates.near_duplicate_groups(df.where("false")).count() == 0


def test_pipeline_keeps_one_of_near_duplicates(spark):
    """Also where doc_ids repeat or are NULL."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(5, a, "s"), (5, a, "s"), (7, a, "t"), (None, a, "s"), (None, b, "s"), (None, b, "s"), (9, c, "s"), (9, a + " " + b, "s"), (11, None, "s")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, df, "")
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[4], *rows[6:]])


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in components.connected_components(edges).collect()}
    assert all(found[i] == 0 for i in range(1, 41)) and found[101] == 100


def test_text_scores(spark, docs):
    learns = F.col("doc_id") % 5 != 1
    rows = {r.doc_id: r for r in compression_model.text_log_probability(docs, learns).collect()}
    texts = {r.doc_id: compression_model.tokens(r.text) + [b"\n"] for r in docs.collect()}
    counts = Counter(w for i, words in texts.items() if i % 5 != 1 for w in words)
    n, kinds = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for i, words in texts.items():
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (kinds + 1))) for w in words)
        assert rows[i].base_score == pytest.approx(base) and rows[i].n_tokens == len(words) and rows[i].train_tokens == n
        assert rows[i].n_known == sum(counts[w] > 0 for w in words) and rows[i].score < 0


def predicted(texts, byte, context):
    """Probability of a byte after a context by brute force over the training texts."""
    after = Counter(t[i + len(context)] for t in texts for i in range(len(t) - len(context)) if t.startswith(context, i) and (i + len(context)) >= compression_model.ORDER)
    if not after:
        return predicted(texts, byte, context[1:]) if context else 1 / 256
    total = sum(after.values())
    if after[byte]:
        return (after[byte] - 0.5) / total
    below = (lambda b: predicted(texts, b, context[1:])) if context else (lambda b: 1 / 256)
    return 0.5 * len(after) / total * below(byte) / (1 - sum(map(below, list(+after))))


@pytest.mark.parametrize("share", [1, 60, 10_000_000])
def test_every_byte_is_scored_after_the_bytes_before_it(spark, monkeypatch, share):
    """Also across words, in training texts, and for runs of bytes that are joined because they are not frequent."""
    monkeypatch.setattr(compression_model, "FREQUENT_RUN", share)
    texts = ["one two  Two one", "two one two", "a one", "", "one two two one", "one one two two", "été two"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.score for r in compression_model.text_log_probability(df, F.col("doc_id") < 4).collect()}
    edge = compression_model.EDGE
    whole = [edge * compression_model.ORDER + b" ".join(compression_model.tokens(t)) + edge for t in texts]
    for i, text in enumerate(whole):
        steps = range(compression_model.ORDER, len(text))
        assert found[i] == pytest.approx(sum(math.log10(predicted(whole[:4], text[j], text[j - compression_model.ORDER : j])) for j in steps))
    assert found[4] > found[5] + 0.1  # the same words in another order


def test_rare_contexts_are_kept(spark):
    """A context that makes up less than one part in 80,000 still predicts its byte."""
    rng = random.Random(8)
    rare = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(30))
    df = spark.createDataFrame([(0, "the " * 20000), (1, rare), (2, rare)], "doc_id long, text string")
    found = {r.doc_id: r.score for r in compression_model.text_log_probability(df, F.col("doc_id") < 2).collect()}
    assert found[2] == found[1] == pytest.approx((len(rare) + 1) * math.log10(0.5), abs=1)


def test_byte_predictions_add_up_to_one(spark):
    words = [b"abab", b"abc", b"\n", b"b", b"abd"]
    keys, owner = compression_model.contexts(words)
    own, place = np.unique(keys, return_inverse=True)
    trie = compression_model.build_trie(own, np.bincount(place, np.array([5, 3, 2, 900, 1])[owner]).astype(float))
    every = bytes(b for b in range(3, 256) if b != 32)
    shorter = trie.score([b"ab"])[0]
    longer = [w for w in trie.score([b"ab" + bytes([b]) for b in every])]
    assert 10**shorter + sum(10**x for x in longer) < 1
