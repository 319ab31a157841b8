"""Distances between sources against plain loops over all terms."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from luxgrid.llm import divergence
from luxgrid.llm.text import table

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def plain(rows, least_docs):
    docs, counts = Counter(), defaultdict(Counter)
    for lang, source, text in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        docs.update((lang or "", w) for w in set(words))
        counts[lang or "", source or ""].update(words)
    differ = lambda p, q: (p - q) ** 2 // (p + q)
    out = []
    for lang in {group[0] for group in counts}:
        kept = [w for (own, w), n in docs.items() if own == lang and n >= least_docs]
        sources = {s: c for (own, s), c in counts.items() if own == lang}

        def shares(count):
            total = sum(count[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (count[w] + 2) // total for w in kept}

        share, usual = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(sum(differ(share[s][w], share[o][w]) for w in kept), o) for o in sources if o != s]
            terms = [(differ(share[s][w], usual[w]), w) for w in kept if sources[s][w] and share[s][w] > usual[w]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 10)):
                found = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def check(docs, least_docs=10):
    got = sorted(map(tuple, divergence.audit_sources(docs, least_docs).collect()))
    assert got == plain([(r.lang, r.source, r.text) for r in docs.collect()], least_docs)
    return got


def test_a_table(spark, folder):
    assert check(table(spark, folder, "documents"))


@pytest.mark.parametrize("least_docs", [1, 2, 1000])
def test_odd_documents(odd_docs, least_docs):
    assert check(odd_docs, least_docs)


def test_an_empty_table(no_docs):
    assert divergence.audit_sources(no_docs).collect() == []


def test_small_blocks_and_early_handing_on(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_ENTRIES", 7)
    rows = [("xx", f"s{i % 5}", " ".join(f"w{'abcdefghij'[(i * j) % 10]}{'é' * (j % 3)}" for j in range(i % 9))) for i in range(60)]
    check(spark.createDataFrame(rows, "lang string, source string, text string"), 3)


def test_counts_are_handed_on_in_bounded_lots(monkeypatch):
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"lang": ["x"] * 4, "source": ["s"] * 4, "text": ["a b a", "a c", "b", "A"]})
    for held in (0, 10**9):
        monkeypatch.setattr(divergence, "COUNTED_BYTES", held)
        total = defaultdict(lambda: np.zeros(2, int))
        for found in divergence.count_terms(iter([batch])):
            for r in found.to_pylist():
                total[r["term"]] += (r["docs"], r["occurrences"])
        assert {t: tuple(n) for t, n in total.items()} == {"a": (3, 4), "b": (2, 2), "c": (1, 1)}


def test_shares_of_huge_counts_are_exact(spark):
    counts = [(10**15 - 1, 3 * 10**15 + 7), (123_456_789_012_345, 10**18 - 1), (2, 4)]
    found = spark.createDataFrame(counts, "n long, total long").select(divergence._share(F.col("n"), F.col("total"))).collect()
    assert [r[0] for r in found] == [1 + 10**9 * n // total for n, total in counts]
