"""Exact and near duplicates against brute force over all texts or pairs."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import xxhash

from luxgrid.llm import exact_dedup, simhash
from luxgrid.llm.components import components
from luxgrid.llm.text import table


def expected_copies(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is not None, i))
    out = []
    for i, t in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", t or "")
        least = min(groups[bare], key=lambda x: (x[0], x[1], x[2] or 0))
        out.append((i, least[2], len(groups[bare]), (-len(t or ""), i) == (least[0], least[2]), hashlib.sha256(bare.encode()).hexdigest()))
    return sorted(out, key=str)


def check_copies(docs):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    got = exact_dedup.find_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, got), key=str) == expected_copies(rows)


def test_copies_of_odd_texts(odd_docs, no_docs):
    check_copies(odd_docs)
    assert exact_dedup.find_copies(no_docs).count() == 0


def test_copies_of_a_table(spark, folder):
    check_copies(table(spark, folder, "documents"))


def slow_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_components(prints):
    """Smallest id reachable over pairs of fingerprints at most 3 bits apart, by trying all pairs."""
    values = sorted(set(prints.values()))
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1 :]:
            if (a ^ b).bit_count() <= 3:
                root[top(b)] = top(a)
    least = defaultdict(lambda: 1 << 62)
    for i, v in prints.items():
        least[top(v)] = min(least[top(v)], i)
    return {i: least[top(v)] for i, v in prints.items()}


def test_near_duplicates_of_a_table(spark, folder):
    docs = table(spark, folder, "documents")
    got = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: slow_fingerprint(r.text) for r in docs.collect()}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == expected_components(prints)


def test_near_duplicates_of_odd_texts(odd_docs, no_docs):
    got = simhash.near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    by_id = {r.doc_id: r.component_id for r in got}
    assert by_id[0] == by_id[1] == by_id[2] == 0  # null, empty and blank texts share fingerprint 0
    assert by_id[100] == by_id[6] == by_id[5] == by_id[None] == 5  # equal but for case and white space
    assert simhash.near_duplicates(no_docs).count() == 0


def test_links_reach_every_close_fingerprint(spark):
    rng = np.random.default_rng(7)
    base = rng.integers(0, 1 << 63, 40, dtype=np.int64)
    prints = {int(b): None for b in base}
    for b in base[:20].tolist():  # chains of fingerprints, each up to 3 bits from the one before
        for _ in range(12):
            for bit in rng.choice(63, rng.integers(1, 4), replace=False).tolist():
                b ^= 1 << bit
            prints[b] = None
    ids = {i: p for i, p in enumerate(prints)}
    found = components(simhash.links_within(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))).collect()
    root = {r.node: r.component for r in found}
    expected = expected_components({i: p % (1 << 64) for i, p in ids.items()})
    got = {i: root.get(p, p) for i, p in ids.items()}
    assert len(set(zip(got.values(), expected.values(), strict=True))) == len(set(expected.values())) == len(set(got.values()))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(1000, i) for i in range(1001, 1200)] + [(5, 5), (7, 6), (7, 6)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 61)} | {i: 1000 for i in range(1001, 1200)}
