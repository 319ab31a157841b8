"""Token counts of whole texts by merging ragged arrays of symbols.

The pieces of many texts are laid end to end in one array of symbols.  In each
step every piece finds its adjacent pair of the lowest merge rank, and all of
them merge at once.  A pair that a merge creates always has a higher rank than
the merge itself, so this gives the symbols that merging one pair at a time
would give.  Pieces without a pair left to merge leave the array.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from luxgrid.llm.text import slices
from luxgrid.llm.vocabulary import PIECES, byte_letters, read_file, special_tokens

#: Pieces whose counts a Python worker remembers, and their most characters.
REMEMBERED, REMEMBERED_CHARS = 400_000, 64
#: Pieces merged together; their arrays fit a core's cache.
TOGETHER = 16_000


class Merges:
    """The merge table: sorted keys of symbol pairs with their ranks and results."""

    def __init__(self, content: str):
        model, letters = json.loads(content)["model"], byte_letters()
        vocab = model["vocab"]
        self.byte_symbol = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_symbol[byte] = vocab[letter]
        self.size = max(vocab.values()) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.results = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.never = len(pairs)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], self.never)

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """Symbols left of each (non-empty) piece after all merges."""
        counts = np.array([len(p) for p in pieces], np.int64)
        symbols = self.byte_symbol[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), counts)
        last = np.append(piece[1:] != piece[:-1], True)
        ranks = np.full(len(symbols), self.never)
        fresh = np.flatnonzero(~last)
        while len(symbols):
            ranks[fresh] = self.rank(symbols[fresh], symbols[fresh + 1])
            ends = np.flatnonzero(last)
            starts = np.append(0, ends[:-1] + 1)
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), ends - starts + 1)
            hits = np.flatnonzero((ranks == lowest) & (lowest < self.never))
            # of overlapping equal pairs (as in "aaa") every other one merges, from the left
            place = np.arange(len(hits))
            run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) > 1, place, 0))
            hits = hits[(place - run) % 2 == 0]
            counts -= np.bincount(piece[hits], minlength=len(counts))
            symbols[hits] = self.results[ranks[hits]]
            ranks[hits] = self.never
            last[hits] = last[hits + 1]
            keep = lowest < self.never
            keep[hits + 1] = False
            merged = (np.cumsum(keep) - 1)[hits]
            symbols, piece, last, ranks = symbols[keep], piece[keep], last[keep], ranks[keep]
            # only pairs that touch a merged symbol have a new rank
            fresh = np.union1d(merged, merged[merged > 0] - 1)
            ranks[fresh] = self.never
            fresh = fresh[~last[fresh]]
        return counts


@lru_cache(maxsize=2)
def _worker(content: str):
    import regex

    special = special_tokens(content)
    split = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
    return Merges(content), regex.compile(PIECES), split, {}


def count_tokens(texts: list[str | None], content: str) -> list[int]:
    """Tokens of each text; a special token's string inside a text is that one token."""
    merges, cut, special, known = _worker(content)
    pieces, extra = [], []
    for t in texts:
        parts = special.split(t) if t and special is not None and special.search(t) else [t or ""]
        extra.append(len(parts) - 1)
        found = cut.findall(parts[0])
        for p in parts[1:]:
            found += cut.findall(p)
        pieces.append(found)
    if len(known) > REMEMBERED:
        known.clear()
    new = list(set().union(*pieces).difference(known))
    if new:
        for at in range(0, len(new), TOGETHER):
            some = new[at : at + TOGETHER]
            known.update(zip(some, merges.count([p.encode("utf-8", "surrogatepass") for p in some]).tolist(), strict=True))
    totals = [e + sum(map(known.__getitem__, p)) for e, p in zip(extra, pieces, strict=True)]
    for p in new:
        if len(p) > REMEMBERED_CHARS:
            del known[p]
    return totals


def token_count(spark: SparkSession, vocabulary: str, text: str = "text") -> Column:
    """Number of tokens of a text column by the byte-level vocabulary file ``vocabulary``.

    Whole texts count, without begin or end tokens; null counts as empty, which
    has no tokens.
    """
    content = spark.sparkContext.broadcast(read_file(vocabulary))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        values = texts.tolist()
        out = [n for a, b in slices(values) for n in count_tokens(values[a:b], content.value)]
        return pd.Series(out, dtype="int64")

    return count(F.col(text))
