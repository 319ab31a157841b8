"""Document quality by logistic regression over hashed word n-grams.

The model is trained online with follow-the-regularised-leader updates: every
weight has its own learning rate, and weights that the evidence does not carry
stay exactly zero.  A text's score is one sparse dot product.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 18
#: Most labelled rows that the model is fitted on: those with the smallest hashed keys.
SAMPLE_ROWS = 8000
EPOCHS = 4
#: Learning rate, its smoothing, and the penalties on absolute and squared weights.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.2, 0.5
#: A run of letters and digits, or of punctuation.
TOKEN = re.compile(rb"[0-9A-Za-z_\x80-\xff]+|[^0-9A-Za-z_\x80-\xff\s]+")


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of a text, with their counts at unit length."""
    tokens = TOKEN.findall((text or "").encode("utf-8", "surrogatepass"))
    words = np.fromiter(map(zlib.crc32, tokens), np.uint64, len(tokens))
    pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]) >> np.uint64(20)
    places, counts = np.unique(np.concatenate([words, pairs]) & np.uint64((1 << BITS) - 1), return_counts=True)
    return places.astype(np.int32), (counts / max(np.linalg.norm(counts), 1e-9)).astype(np.float32)


@dataclass
class Model:
    """Weights by hashed place; the last one is the bias."""

    weights: np.ndarray

    def score(self, text: str | None) -> float:
        places, values = features(text)
        return float(1 / (1 + np.exp(-(self.weights[places] @ values + self.weights[-1]))))


def follow_leader(examples: list[tuple[np.ndarray, np.ndarray, float]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights after ``epochs`` passes over (places, values, label), in the order given."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at):
        leader = z[at]
        return np.where(np.abs(leader) <= L1, 0.0, (np.sign(leader) * L1 - leader) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(epochs):
        for places, values, label in examples:
            places, values = np.append(places, 1 << BITS), np.append(values, 1.0)
            w = weights(places)
            g = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
            z[places] += g - (np.sqrt(n[places] + g * g) - np.sqrt(n[places])) / ALPHA * w
            n[places] += g * g
    return weights(slice(None)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit the model on at most ``sample_rows`` labelled documents.

    ``labels`` holds ``key`` and ``label`` (0 or 1); rows with a null in either
    are left out, and of contradicting labels 1 counts.  Of documents that share
    a key the text that sorts first counts.  So the sample is bounded, and it is
    fitted in one task.  Without any label every score is 0.5.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(key).alias("_id"))
    known = known.agg(F.max(label).cast("double").alias("_label")).orderBy(F.xxhash64("_id"), "_id").limit(sample_rows)
    sample = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(known), "_id")
    sample = sample.groupBy("_id", "_label").agg(F.min("_text").alias("_text")).select("_id", "_text", "_label")

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            places, values = zip(*map(features, f["_text"]), strict=True) if len(f) else ((), ())
            yield pd.DataFrame({"_id": f["_id"], "_label": f["_label"], "places": places, "values": values})

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = [x for f in frames for x in zip(f["places"], f["values"], f["_label"], strict=True)]
        w = follow_leader(examples)
        yield pd.DataFrame({"place": np.flatnonzero(w), "weight": w[w != 0]})

    measured = sample.mapInPandas(measure, "_id long, _label double, places array<int>, values array<float>")
    ordered = measured.repartition(1).sortWithinPartitions(F.xxhash64("_id"), "_id")
    found = ordered.mapInPandas(fit, "place long, weight float").toPandas()
    weights = np.zeros((1 << BITS) + 1, np.float32)
    weights[found["place"].to_numpy(np.int64)] = found["weight"]
    return Model(weights)


def quality_score(model: Model, text: str = "text") -> Column:
    """The model's score of a text column, 0 to 1; a null text is scored as an empty one, by the bias alone."""

    @F.pandas_udf("double")
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return column(F.col(text))
