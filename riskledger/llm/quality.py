"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of about a kilobyte.  Every passage is
encoded from its characters' classes, their transitions and its redundancy;
a gated attention network, learned from document labels alone, weighs the
passages, and a logistic layer scores the weighted mean of their encodings.
"""

from __future__ import annotations

import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.language import held_out
from riskledger.llm.tables import read

PASSAGE_BYTES = 1024
#: Labelled documents to train on, at most.
TRAINING_DOCUMENTS = 3000
HIDDEN, ATTENTION = 24, 12
EPOCHS, LEARNING_RATE, DECAY = 60, 0.01, 1e-4

# Classes of bytes: each ASCII punctuation mark has its own, letters, digits and spaces share theirs.
_GROUPS = [string.ascii_lowercase, string.ascii_uppercase, string.digits, " ", "\n", "\t\r\x0b\x0c", *string.punctuation]
CLASSES = len(_GROUPS) + 2
#: Coarse classes for transitions: the first six, non-ASCII, controls, and punctuation as one.
COARSE = 9


def _byte_classes() -> tuple[np.ndarray, np.ndarray]:
    fine = np.full(256, CLASSES - 1, dtype=np.int32)
    fine[128:] = CLASSES - 2
    for i, group in enumerate(_GROUPS):
        fine[[ord(c) for c in group]] = i
    coarse = np.where(fine < 6, fine, np.where(fine == CLASSES - 2, 6, np.where(fine == CLASSES - 1, 7, 8)))
    return fine, coarse.astype(np.int32)


FINE_CLASS, COARSE_CLASS = _byte_classes()
FEATURES = CLASSES + COARSE * COARSE + 3


def passage_features(text: str | None) -> np.ndarray:
    """One row of features per passage of the whole text; one row of zeros for an empty one."""
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return np.zeros((1, FEATURES), dtype=np.float32)
    codes = np.frombuffer(data, dtype=np.uint8)
    count = -(-len(codes) // PASSAGE_BYTES)
    place = np.arange(len(codes)) // PASSAGE_BYTES
    lengths = np.bincount(place, minlength=count).astype(np.float32)[:, None]
    shares = np.bincount(place * CLASSES + FINE_CLASS[codes], minlength=count * CLASSES).reshape(count, CLASSES) / lengths
    kinds = COARSE_CLASS[codes]
    steps = place[1:] * COARSE * COARSE + kinds[:-1] * COARSE + kinds[1:]
    moves = np.bincount(steps, minlength=count * COARSE * COARSE).reshape(count, -1) / lengths
    packed = [len(zlib.compress(data[i : i + PASSAGE_BYTES], 1)) for i in range(0, len(data), PASSAGE_BYTES)]
    redundancy = np.array(packed, dtype=np.float32)[:, None] / (lengths + 64)
    return np.hstack([np.sqrt(shares), np.sqrt(moves), redundancy, redundancy**2, lengths / PASSAGE_BYTES]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    layers: dict[str, np.ndarray]

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores documents whose passages begin at ``starts``; keeps what training needs."""
        w = self.layers
        x = (passages - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        v, u = np.tanh(h @ w["content"]), _sigmoid(h @ w["gate"])
        raw = (v * u) @ w["attend"]
        bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        weight = np.exp(raw - np.maximum.reduceat(raw, starts)[bag])
        weight /= np.add.reduceat(weight, starts)[bag]
        z = np.add.reduceat(h * weight[:, None], starts)
        return {"x": x, "h": h, "v": v, "u": u, "bag": bag, "weight": weight, "z": z, "score": _sigmoid(z @ w["output"] + w["bias"])}

    def score(self, texts: list[str | None]) -> np.ndarray:
        bags = [passage_features(t) for t in texts]
        starts = np.cumsum([0, *map(len, bags[:-1])])
        return self.forward(np.vstack(bags), starts)["score"].astype(np.float64) if bags else np.zeros(0)


def gradients(w: dict[str, np.ndarray], f: dict[str, np.ndarray], labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the weighted log loss by back-propagation."""
    error = (f["score"] - labels) * weights
    to_z = error[:, None] * w["output"][None, :]
    per_passage = to_z[f["bag"]]
    along = (per_passage * f["h"]).sum(axis=1)
    mean = np.bincount(f["bag"], along * f["weight"], minlength=len(labels))
    to_raw = f["weight"] * (along - mean[f["bag"]])
    to_v = to_raw[:, None] * w["attend"] * f["u"] * (1 - f["v"] ** 2)
    to_u = to_raw[:, None] * w["attend"] * f["v"] * f["u"] * (1 - f["u"])
    to_h = per_passage * f["weight"][:, None] + to_v @ w["content"].T + to_u @ w["gate"].T
    to_code = to_h * (1 - f["h"] ** 2)
    return {
        "encode": f["x"].T @ to_code, "encode_bias": to_code.sum(axis=0),
        "content": f["h"].T @ to_v, "gate": f["h"].T @ to_u, "attend": (f["v"] * f["u"]).T @ to_raw,
        "output": f["z"].T @ error, "bias": error.sum(keepdims=True),
    }


def fit(bags: list[np.ndarray], labels: list[int], seed: int = 7) -> QualityModel:
    """Trains on bags of passage features with Adam; without both labels, the score is their mean."""
    rng = np.random.default_rng(seed)
    every = np.vstack(bags) if bags else np.zeros((1, FEATURES), np.float32)
    size = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "content": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION), "attend": (ATTENTION,), "output": (HIDDEN,), "bias": (1,)}
    layers = {k: (rng.normal(0, 1 / np.sqrt(s[0]), s) if k not in ("encode_bias", "bias") else np.zeros(s)).astype(np.float32) for k, s in size.items()}
    model = QualityModel(every.mean(axis=0), every.std(axis=0) + 0.01, layers)
    y = np.array(labels, dtype=np.float32)
    positive = float(y.mean()) if len(y) else 0.5
    if len(set(labels)) < 2:
        layers["output"][:] = 0
        layers["bias"][:] = np.log(np.clip(positive, 0.01, 0.99) / (1 - np.clip(positive, 0.01, 0.99)))
        return model
    balance = np.where(y > 0, 0.5 / positive, 0.5 / (1 - positive)).astype(np.float32)
    first = {k: np.zeros_like(v) for k, v in layers.items()}
    second = {k: np.zeros_like(v) for k, v in layers.items()}
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(bags))
        for part in np.array_split(order, max(1, len(order) // 128)):
            chosen = [bags[i] for i in part]
            starts = np.cumsum([0, *map(len, chosen[:-1])])
            seen = model.forward(np.vstack(chosen), starts)
            step += 1
            for k, g in gradients(layers, seen, y[part], balance[part] / len(part)).items():
                g = g + DECAY * layers[k]
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                layers[k] -= LEARNING_RATE * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits a model on the whole texts of a bounded sample of labelled documents, drawn by a hash of doc_id."""
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_DOCUMENTS)
    )
    sample = docs.select("doc_id", "text").join(chosen, "doc_id")

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([passage_features(t).ravel() for t in texts.to_pylist()], pa.list_(pa.float32()))

    rows = sample.select("doc_id", F.arrow_udf(encode, "array<float>")("text").alias("x"), "quality").toPandas()
    rows = rows.sort_values("doc_id")
    return fit([np.asarray(x, np.float32).reshape(-1, FEATURES) for x in rows["x"]], rows["quality"].tolist())


def predict(model: QualityModel, text: Column | str) -> Column:
    """How likely a text is of good quality, 0 to 1; NULL counts as an empty text."""

    def score(texts: pa.Array) -> pa.Array:
        found = texts.to_pylist()
        return pa.array(np.concatenate([model.score(found[i : i + 256]) for i in range(0, len(found), 256)] or [np.zeros(0)]))

    return F.arrow_udf(score, "double")(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; a third of them is held out of training."""
    docs = read(spark, folder, "documents")
    kept_back = F.coalesce(held_out(3, 1), F.lit(False))
    model = train(docs, read(spark, folder, "labels").where(~kept_back))
    scored = docs.select("doc_id", kept_back.alias("held_out"), predict(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
