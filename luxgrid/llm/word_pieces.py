"""Encoding texts with a pair-encoding vocabulary of lower-case words, and decoding them again.

The words of many texts are laid end to end and an index maps each pair of
neighbouring symbols to all places where it stands.  The pairs present are
merged from the lowest rank up; a merge looks only at its own places and adds
the pairs that it creates to the index.  A text is cut at its spaces first, and
a worker remembers the tokens of what stands between them.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from luxgrid.llm.text import parts
from luxgrid.llm.vocabulary import byte_letters

#: How such tokenizers cut a normalised text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Words, and stretches between spaces, whose tokens a Python worker remembers, and their most characters.
REMEMBERED, REMEMBERED_CHARS = 300_000, 64
#: Symbols that are indexed together; their lists fit a core's cache.
TOGETHER = 100_000


def read_file(path: str) -> str:
    """The file's content, for shipping to the executors; their disks need not have the file."""
    with open(path, encoding="utf-8") as f:
        content = f.read()
    kind = json.loads(content)
    if kind["model"]["type"] != "BPE" or not kind["model"]["end_of_word_suffix"] or kind["decoder"] is not None:
        raise ValueError(f"{path} does not hold a pair encoding that marks the ends of words")
    if any(" " in t["content"] or t["normalized"] for t in kind["added_tokens"]):
        raise ValueError(f"{path} has special tokens that depend on more than their own letters")
    return content


@lru_cache(maxsize=1)
def _library(content: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(content)


class Vocabulary:
    """Symbols, merge rules and special tokens of a vocabulary file."""

    def __init__(self, content: str):
        import regex

        kind, letters = json.loads(content), byte_letters()
        vocab, end = kind["model"]["vocab"], kind["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in kind["added_tokens"]}
        self.names = {i: t for t, i in (vocab | self.special).items()}
        self.inner, self.final = [0] * 256, [0] * 256
        for letter, byte in letters.items():
            self.inner[byte], self.final[byte] = vocab[letter], vocab[letter + end]
        self.gap = max(self.names) + 1  # stands between words and pairs with nothing
        self.size = self.gap + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in kind["model"]["merges"]]
        self.rules = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.ranks = {a * self.size + b: r for r, (a, b, _) in enumerate(self.rules)}
        first_use: dict[int, int] = {}
        for r, (a, b, _) in enumerate(self.rules):
            first_use.setdefault(a, r)
            first_use.setdefault(b, r)
        if any(first_use.get(made, r + 1) < r for r, (_, _, made) in enumerate(self.rules)):
            raise ValueError("a merge creates a pair of a lower rank, so pairs cannot be merged rank by rank")
        self.cut = regex.compile(WORDS)
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.content = content
        self.known: dict[str, bytes] = {"": b""}
        self.tokens = self._special_tokens()

    def words(self, text: str) -> list[bytes]:
        """The words of a text without special tokens, as UTF-8."""
        if not text.isascii() and any(unicodedata.category(c) == "Cn" for c in text):
            # letters newer than Python's tables: only the tokenizer itself knows what it takes them for
            letters = byte_letters()
            library = _library(self.content)
            found = library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(text))
            return [bytes(letters[c] for c in w) for w, _ in found]
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()  # no final sigma at the ends of words
        return [w.encode() for w in self.cut.findall(text)]

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """The tokens of each word."""
        symbols, starts = [], []
        for w in words:
            starts.append(len(symbols))
            symbols += [self.inner[b] for b in w[:-1]]
            symbols += (self.final[w[-1]], self.gap)
        starts.append(len(symbols))
        right, left = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        ranks, size = self.ranks, self.size
        places: dict[int, list[int]] = {}
        for i, (a, b) in enumerate(zip(symbols, symbols[1:])):
            rank = ranks.get(a * size + b)
            if rank is not None:
                places.setdefault(rank, []).append(i)
        active = list(places)
        heapify(active)
        while active:
            rank = heappop(active)
            a, b, made = self.rules[rank]
            for i in sorted(places.pop(rank)):  # from the left, as in "aaa"
                j = right[i]
                if symbols[i] != a or symbols[j] != b:
                    continue  # one of the two has gone into another merge
                symbols[i], symbols[j] = made, -1
                after, before = right[j], left[i]
                right[i], left[after] = after, i
                for at, new in ((before, ranks.get(symbols[before] * size + made)), (i, ranks.get(made * size + symbols[after]))):
                    if new is not None:
                        if new in places:
                            places[new].append(at)
                        else:
                            places[new] = [at]
                            heappush(active, new)
        return [[s for s in symbols[a : b - 1] if s >= 0] for a, b in zip(starts, starts[1:])]

    def learn(self, stretches: set[str]) -> None:
        """Remember the tokens of stretches of text that hold no space."""
        found: dict[str, list[bytes | str]] = {}
        for s in stretches:
            if self.cut_special is not None and self.cut_special.search(s):
                pieces = self.cut_special.split(s)
                found[s] = [w for p in pieces for w in ([p] if p in self.special else self.words(p))]
            else:
                found[s] = self.words(s)
        if len(self.tokens) > REMEMBERED:
            self.tokens = self._special_tokens()
        new = list(set().union(*found.values()).difference(self.tokens))
        start = held = 0
        for end, w in enumerate(new, 1):
            held += len(w) + 1
            if held >= TOGETHER or end == len(new):
                merged = self.merge(new[start:end])
                self.tokens.update(zip(new[start:end], [struct.pack(f"<{len(ids)}I", *ids) for ids in merged], strict=True))
                start, held = end, 0
        for s, words in found.items():
            self.known[s] = b"".join(map(self.tokens.__getitem__, words))
        for w in new:
            if len(w) > REMEMBERED_CHARS:
                del self.tokens[w]

    def _special_tokens(self) -> dict[bytes | str, bytes]:
        return {t: struct.pack("<I", i) for t, i in self.special.items()}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The tokens of each text, as little-endian unsigned 32-bit numbers."""
        out: list[list[bytes]] = [[] for _ in texts]
        waiting, held = [], 0
        for n, t in enumerate(texts):
            for part in parts(t or ""):
                waiting.append((n, part.split(" ")))
                held += len(part)
                if held >= TOGETHER:
                    self._settle(waiting, out)
                    waiting, held = [], 0
        self._settle(waiting, out)
        return [b"".join(found) for found in out]

    def _settle(self, waiting: list[tuple[int, list[str]]], out: list[list[bytes]]) -> None:
        if len(self.known) > REMEMBERED:
            self.known = {"": b""}
        new = set().union(*[stretches for _, stretches in waiting]).difference(self.known)
        self.learn(new)
        for n, stretches in waiting:
            out[n].append(b"".join(map(self.known.__getitem__, stretches)))
        for s in new:
            if len(s) > REMEMBERED_CHARS:
                del self.known[s]

    def decode(self, ids: bytes | None) -> str:
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


@lru_cache(maxsize=2)
def _worker(content: str) -> Vocabulary:
    return Vocabulary(content)


def encode(spark: SparkSession, vocabulary: str, text: str = "text") -> Column:
    """The tokens of a text column by the vocabulary file ``vocabulary``, as little-endian unsigned 32-bit numbers.

    Whole texts are encoded, without begin or end tokens; the string of a
    special token inside a text is that token.  Null counts as empty, which has
    no tokens.
    """
    content = spark.sparkContext.broadcast(read_file(vocabulary))

    @F.pandas_udf("binary")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(_worker(content.value).encode(texts.tolist()), dtype=object)

    return run(F.col(text))


def decode(spark: SparkSession, vocabulary: str, ids: str) -> Column:
    """The text of a column that :func:`encode` made: the tokens' own letters, a space between them.

    A vocabulary of this kind does not restore white space or capitals.  Null
    counts as no tokens, which give an empty text.
    """
    content = spark.sparkContext.broadcast(read_file(vocabulary))

    @F.pandas_udf("string")
    def run(tokens: pd.Series) -> pd.Series:
        return pd.Series([_worker(content.value).decode(t) for t in tokens], dtype=object)

    return run(F.col(ids))


def round_trip(spark: SparkSession, vocabulary: str, text: str = "text") -> Column:
    """A struct of ``ids``, as :func:`encode` gives them, and ``decoded``, what :func:`decode` makes of those.

    One worker does both, so the vocabulary is in memory once and every text is encoded once.
    """
    content = spark.sparkContext.broadcast(read_file(vocabulary))

    @F.pandas_udf("ids binary, decoded string")
    def run(texts: pd.Series) -> pd.DataFrame:
        worker = _worker(content.value)
        ids = worker.encode(texts.tolist())
        return pd.DataFrame({"ids": ids, "decoded": [worker.decode(i) for i in ids]}, dtype=object)

    return run(F.col(text))
