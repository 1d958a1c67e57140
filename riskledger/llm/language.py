"""Language identification with blended-spectrum string kernels.

The kernel of two texts is the number of distinct character n-grams (n from
1 to 3) that both contain, divided by the geometric mean of their own
numbers.  A Nystroem approximation spans the feature space by landmark texts,
and kernel ridge regression, one language against the rest, is fitted there.
Scoring a batch of texts is one product of its presence matrix with the
landmarks' matrix, which already holds the regression weights.

Letters count by their code points, whatever the script, in lower case;
everything that is not a letter is a separator.  N-grams are hashed to the
columns of the presence matrix, so a text of any length is a row of bits of
one size.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskledger.llm.tables import pieces, read

UNDETERMINED = "und"
#: Training texts per language; each is used whole.
TEXTS_PER_LANGUAGE = 300
LANDMARKS_PER_LANGUAGE = 40
#: Columns that n-grams are hashed to, as a power of two.
COLUMN_BITS = 15
RIDGE = 0.1
#: Texts whose presence matrix is held at a time.
BATCH = 64

_FACTORS = [np.uint32(f) for f in (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)]


@dataclass
class LanguageModel:
    """``weights``: presence column by language."""

    languages: list[str]
    weights: np.ndarray

    def score(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text; ``und`` and 0 without any letter."""
        seen = np.stack([ngram_columns(text) for text in texts]).astype(np.float32)
        scores = seen @ self.weights
        top = scores.argmax(axis=1)
        value = np.clip(scores[np.arange(len(texts)), top] / np.sqrt(np.maximum(seen.sum(axis=1), 1)), 0, 1)
        known = np.array([text is not None and has_letter(text) for text in texts])
        return [self.languages[t] if k else UNDETERMINED for t, k in zip(top, known)], np.where(known, value, 0.0).astype(float)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@lru_cache(1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(point).isalpha() for point in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngram_columns(text: str | None) -> np.ndarray:
    """One flag per presence column, true where an n-gram of the text falls."""
    seen = np.zeros(1 << COLUMN_BITS, bool)
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    grams = codes = np.where(letters()[codes], codes, np.uint32(0))
    for n, factor in enumerate(_FACTORS):
        if n:
            grams = grams[:-1] * np.uint32(0x01000193) + codes[n:]
        mixed = (grams + np.uint32(n)) * factor
        seen[(mixed ^ (mixed >> np.uint32(15))) * _FACTORS[0] >> np.uint32(32 - COLUMN_BITS)] = True
        if len(grams) < 2:
            break
    return seen


def packed_columns(text: Column | str) -> Column:
    """The flags of :func:`ngram_columns`, eight to a byte."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([np.packbits(ngram_columns(t)).tobytes() for part in pieces(texts) for t in part], pa.binary())

    return F.arrow_udf(run, "binary")(text)


def _normed(packed: np.ndarray) -> np.ndarray:
    seen = np.unpackbits(packed, axis=1).astype(np.float32)
    return seen / np.sqrt(np.maximum(seen.sum(axis=1, keepdims=True), 1))


def fit(packed: list[bytes], languages: list[str]) -> LanguageModel:
    """Trains on packed presence columns of texts and their languages; without any, every text is undetermined."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([UNDETERMINED], np.zeros((1 << COLUMN_BITS, 1), np.float32))
    rows = np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1)
    chosen: list[int] = []
    for name in names:
        chosen += [i for i, lang in enumerate(languages) if lang == name][:LANDMARKS_PER_LANGUAGE]
    landmarks = _normed(rows[chosen])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    values, vectors = values[values > 1e-5], vectors[:, values > 1e-5]
    project = landmarks.T @ (vectors / np.sqrt(values)).astype(np.float32)
    features = np.concatenate([_normed(rows[i : i + BATCH]) @ project for i in range(0, len(rows), BATCH)]).astype(np.float64)
    targets = np.array([[float(lang == name) for name in names] for lang in languages])
    # Languages weigh alike, however many of the texts are theirs.
    share = (targets / targets.sum(axis=0)).sum(axis=1, keepdims=True) * len(rows) / len(names)
    gram = features.T @ (features * share) + RIDGE * np.eye(features.shape[1])
    regression = np.linalg.solve(gram, features.T @ (targets * share))
    return LanguageModel(names, project @ regression.astype(np.float32))


def train(docs: DataFrame) -> LanguageModel:
    """Fits a model on a bounded sample of the rows that have a text and a lang.

    The sample is drawn by a hash of doc_id: ``TEXTS_PER_LANGUAGE`` texts a
    language, or somewhat more where doc_ids repeat or are NULL.  Of each
    text, only its presence columns reach the driver.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "doc_id", "text")
    draw = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.select("lang", "doc_id")
        .withColumn("rank", F.row_number().over(draw))
        .where(F.col("rank") <= TEXTS_PER_LANGUAGE)
        .select(F.col("lang").alias("_lang"), F.col("doc_id").alias("_id"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("lang") == F.col("_lang"))
    sample = labelled.join(chosen, same, "left_semi").select("lang", packed_columns("text").alias("seen")).collect()
    sample.sort(key=lambda row: (row["lang"], bytes(row["seen"])))
    return fit([bytes(row["seen"]) for row in sample], [row["lang"] for row in sample])


def predict(model: LanguageModel, text: Column | str) -> Column:
    """A struct with the language and score (0 to 1) of a text; ``und`` and 0 if it has no letter."""

    def score(texts: pa.Array) -> pa.Array:
        names, best = [], []
        for part in pieces(texts, BATCH):
            found, values = model.score(part)
            names += found
            best += values.tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(best, pa.float64())], ["lang", "score"])

    return F.arrow_udf(score, "lang string, score double")(text)


def held_out(parts: int, part: int) -> Column:
    """True for the fixed share of documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out of training."""
    docs = read(spark, folder, "documents")
    kept_back = F.coalesce(held_out(4, 2), F.lit(False))
    model = train(docs.where(~kept_back))
    scored = docs.select("doc_id", kept_back.alias("held_out"), predict(model, "text").alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
