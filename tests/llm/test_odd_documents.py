"""Texts, ids and columns that ordinary tables do not have; all texts here are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskledger.llm import compression_model, language, mixture, near_duplicates, tables

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


def test_languages_with_separate_signs_are_told_apart(spark):
    draw = random.Random(1)
    signs = {"a": [chr(0x4E00 + i) for i in range(3000)], "b": [chr(0x6000 + i) for i in range(3000)]}
    made = [(i, "x" * 30_000 * (i % 2) + " " + "".join(draw.choices(signs["ab"[i % 2]], k=300)), "ab"[i % 2], 0, 0) for i in range(300)]
    model = language.train(spark.createDataFrame(made, "doc_id long, text string, lang string, _lang int, _id int"))
    new = ["".join(draw.choices(signs["ab"[i % 2]], k=200)) for i in range(50)]
    assert model.score(new)[0] == ["a", "b"] * 25
    assert model.score([None, "", "12 .", "é"])[0][:3] == ["und"] * 3


def test_sources_without_words_take_no_room(spark):
    sizes = [(1, "a", 10), (2, "a", 20), (3, "b", 0), (4, "b", None), (None, None, 5), (1, "b", 0)]
    mix = mixture.mix_sources(spark.createDataFrame(sizes, "doc_id long, source string, size long"))
    rows = mix.where("source = 'b'").collect()
    assert len(rows) == 3 and all(r["taken"] and r["target"] == 0 for r in rows)
    assert mix.where("taken").agg(F.sum("size")).first()[0] <= 35
    nothing = mixture.mix_sources(spark.createDataFrame([(1, "a", 0)], "doc_id long, source string, size long"))
    assert [tuple(r) for r in nothing.select("doc_id", "target", "taken").collect()] == [(1, 0.0, True)]


def test_scores_do_not_depend_on_ids(spark):
    texts = ["one two three", "one two four", "five rare words here", None]
    alone = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    same = spark.createDataFrame([(7, texts[0]), (7, texts[1]), (None, texts[2]), (None, None)], "doc_id long, text string")
    columns = ["n_tokens", "n_known", "base_score", "score"]
    learns = F.col("text").startswith("one")
    got = [sorted(tuple(round(v, 9) for v in r) for r in compression_model.text_log_probability(d, learns).select(columns).collect()) for d in (alone, same)]
    assert got[0] == got[1]


@pytest.mark.parametrize("limit", [0, 1000])
def test_groups_are_the_same_however_tables_are_joined(spark, limit, monkeypatch):
    monkeypatch.setattr(tables, "SENT_ROWS", limit)
    draw = random.Random(2)
    base = [f"w{draw.randrange(500)}" for _ in range(200)]
    docs = [(i, " ".join(base[: 200 - i])) for i in range(12)] + [(20 + i, " ".join(draw.choices(base, k=50))) for i in range(5)]
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in groups.collect()} == {i: 0 for i in range(12)} | {20 + i: 20 + i for i in range(5)}


def test_stages_keep_the_columns_of_documents(spark):
    draw = random.Random(3)
    made = [(i % 30 or None, " ".join(f"w{draw.randrange(99)}" for _ in range(30)), "en", "s" if i % 3 else None, 1, 1, 2) for i in range(40)]
    docs = spark.createDataFrame(made, DOCUMENTS + ", _row int, _id int")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.union(docs.limit(5)), "")
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.collect()))
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and 1000 < 30 * mixed.count() <= 1200 * 3
    empty = docs.where("false")
    for _, stage in corpus_pipeline.STAGES[2:]:
        assert stage(spark, empty, "").count() == 0
    ids = corpus_pipeline.encode_texts(spark, docs, "").collect()
    assert len(ids) == 40 and all(len(r["token_ids"]) >= 30 for r in ids)
