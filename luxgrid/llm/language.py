"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  An n-gram is the product of its
letters' vectors, each rotated by its place in the n-gram; a text is the sum of
its n-grams.  A language's profile is the sum over its training texts, and a
text belongs to the language whose profile has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luxgrid.llm.text import slices

DIMENSION, GRAM = 1024, 3
UNKNOWN = "und"
#: Texts and distinct n-grams whose counts are held as one table.
TOGETHER, GRAMS = 256, 4096


def letter_vectors(letters: np.ndarray, dimension: int = DIMENSION) -> np.ndarray:
    """The random vector of each code point; the same everywhere, as the code point seeds it."""
    return np.stack([np.random.default_rng(int(c)).integers(0, 2, dimension, dtype=np.int8) * 2 - 1 for c in letters]).astype(np.float32)


class Encoder:
    """Turns texts into sums of n-gram vectors; remembers the letters it has met."""

    def __init__(self, dimension: int = DIMENSION):
        self.dimension = dimension
        self.index = np.full(0x110000, -1, np.int32)  # by code point: its letter, 0 for what is no letter
        self.vectors = letter_vectors(np.array([0x20]), dimension)

    def _learn(self, points: np.ndarray) -> None:
        new = np.unique(points[self.index[points] < 0])
        letters = np.array([c for c in new.tolist() if chr(c).isalpha()], np.int64)
        self.index[new] = 0
        if len(letters):
            self.index[letters] = len(self.vectors) + np.arange(len(letters))
            self.vectors = np.vstack([self.vectors, letter_vectors(letters, self.dimension)])

    def encode(self, texts: list[str]) -> np.ndarray:
        """One row per text; zero for a text without letters."""
        out = np.zeros((len(texts), self.dimension), np.float32)
        lines = [f" {t.lower()} " for t in texts]
        points = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
        self._learn(points)
        row = np.repeat(np.arange(len(lines)), [len(x) for x in lines])
        letters = self.index[points].astype(np.int64)
        keep = np.append(True, (letters[1:] > 0) | (letters[:-1] > 0) | (row[1:] != row[:-1]))  # runs of other characters are one gap
        letters, row = letters[keep], row[keep]
        if len(letters) < GRAM:
            return out
        size = len(self.vectors)
        gram = letters[:-2] * size * size + letters[1:-1] * size + letters[2:]
        whole = (row[:-2] == row[2:]) & (letters[1:-1] > 0)
        gram, row = gram[whole], row[:-2][whole]
        grams, which = np.unique(gram, return_inverse=True)
        first, middle, last = grams // (size * size), grams // size % size, grams % size
        order = np.argsort(which, kind="stable")
        row, which = row[order], which[order]
        for at in range(0, len(grams), GRAMS):  # texts of many letters have too many n-grams for one table
            part = slice(at, at + GRAMS)
            width = len(grams[part])
            here = slice(*np.searchsorted(which, [at, at + width]))
            counts = np.bincount(row[here] * width + which[here] - at, minlength=len(texts) * width).reshape(len(texts), width).astype(np.float32)
            bound = np.roll(self.vectors[first[part]], 2, axis=1) * np.roll(self.vectors[middle[part]], 1, axis=1) * self.vectors[last[part]]
            out += counts @ bound
        return out

    def blocks(self, texts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
        for a, b in slices(texts, 1_000_000):
            for at in range(a, b, TOGETHER):
                yield at, self.encode(texts[at : min(at + TOGETHER, b)])


@dataclass
class Profiles:
    """Language names and their unit profile vectors."""

    names: list[str]
    vectors: np.ndarray


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", dimension: int = DIMENSION) -> Profiles:
    """Profiles of the languages of all rows with a text and a language.

    Each partition sums its texts, at equal weight, into one vector per language;
    only those sums, a row per language and partition, are added up further.
    """

    def bundle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, sums = Encoder(dimension), {}
        for frame in frames:
            names = frame["lang"].tolist()
            for at, vectors in encoder.blocks(frame["text"].tolist()):
                vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                for i, v in enumerate(vectors.astype(np.float64)):
                    sums[names[at + i]] = sums.get(names[at + i], 0) + v
        yield pd.DataFrame([(n, p, x) for n, v in sums.items() for p, x in enumerate(v)], columns=["lang", "place", "x"])

    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    sums = rows.mapInPandas(bundle, "lang string, place int, x double").groupBy("lang", "place").agg(F.sum("x").alias("x"))
    table = sums.toPandas().pivot(index="lang", columns="place", values="x").sort_index()
    vectors = table.to_numpy(np.float64).reshape(len(table), dimension)
    if len(table):
        vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return Profiles(table.index.tolist(), vectors.astype(np.float32))


def identify(profiles: Profiles, text: str = "text", dimension: int = DIMENSION) -> Column:
    """``lang`` and ``score`` (0 to 1, the cosine) of a text column as a struct.

    A null text or one without a letter is ``und`` with score 0, as is every
    text when no profile was learned.  Ties go to the first name.
    """

    @F.pandas_udf("lang string, score double")
    def column(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(dimension)
        for texts in parts:
            langs, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            values = [t or "" for t in texts]
            for at, vectors in encoder.blocks(values) if profiles.names else ():
                length = np.linalg.norm(vectors, axis=1)
                lettered = [any(map(str.isalpha, t)) for t in values[at : at + len(vectors)]]
                cosine = vectors @ profiles.vectors.T / np.maximum(length, 1e-9)[:, None]
                best = cosine.argmax(axis=1)
                for i in np.flatnonzero(lettered):
                    langs[at + i], scores[at + i] = profiles.names[best[i]], min(1.0, max(0.0, float(cosine[i, best[i]])))
            yield pd.DataFrame({"lang": langs, "score": scores})

    return column(F.col(text))
