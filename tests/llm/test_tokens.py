"""Token counts and packed sequences against the tokenizer library."""

import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from luxgrid.llm import jobs, packing, token_counts
from luxgrid.llm.text import table
from luxgrid.llm.vocabulary import read_file, token_ids


def ids_of(vocabulary, rows):
    tokenizer = Tokenizer.from_file(vocabulary)
    return [(r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in rows]


def check_counts(spark, docs, vocabulary):
    got = docs.select("doc_id", token_counts.token_count(spark, vocabulary).alias("n")).collect()
    assert sorted(map(str, ((r.doc_id, r.n) for r in got))) == sorted(map(str, ((i, len(x)) for i, x in ids_of(vocabulary, docs.collect()))))


def test_counts_of_odd_texts(spark, odd_docs, no_docs, vocabulary):
    check_counts(spark, odd_docs, vocabulary)
    check_counts(spark, no_docs, vocabulary)


def test_counts_of_a_table(spark, folder, vocabulary):
    check_counts(spark, table(spark, folder, "documents"), vocabulary)


def test_any_text_counts_as_the_library_does(vocabulary):
    tokenizer, content = Tokenizer.from_file(vocabulary), read_file(vocabulary)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.characters(codec="utf-8", exclude_categories=["Cn", "Cs"], max_codepoint=0x2FFF), max_size=60))
    def check(text):
        assert token_counts.count_tokens([text], content) == [len(tokenizer.encode(text, add_special_tokens=False).ids)]

    check()


def test_any_text_is_encoded_as_the_library_does(vocabulary):
    tokenizer, content = Tokenizer.from_file(vocabulary), read_file(vocabulary)
    expected = lambda text: tokenizer.encode(text, add_special_tokens=False).ids

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.characters(codec="utf-8", exclude_categories=["Cn", "Cs"], max_codepoint=0x2FFF), max_size=60))
    def check(text):
        assert token_ids(text, content).tolist() == expected(text)

    check()
    for text in (" " * 1_000_000 + "x", "\n" * 1_000_000, "a" * 1_000_000, "<|endoftext|>" * 9 + "\t" * 700_000):
        assert token_ids(text, content).tolist() == expected(text)


def test_packing_very_long_runs(spark, vocabulary):
    docs = spark.createDataFrame([(1, " " * 1_000_000), (2, "\n" * 1_000_000 + "end"), (3, "a b c")], "doc_id long, text string")
    check_packing(docs, vocabulary)


def check_packing(docs, vocabulary, padding=0.03):
    pieces = packing.pack(docs, vocabulary).collect()
    expected = sorted((str(i), [*x, 0]) for i, x in ids_of(vocabulary, docs.collect()))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert len(p.token_ids) == 4 * p.length > 0
    repeats = len(expected) - len(by_doc)
    if not repeats:
        for i, ids in expected:
            own = sorted(by_doc[int(i)], key=lambda p: p.start)
            assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own[:-1]]]).tolist()
            assert np.frombuffer(b"".join(p.token_ids for p in own), "<u4").tolist() == ids
            assert {p.doc_tokens for p in own} == {len(ids)}
    total = waste = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *[p.length for p in own[:-1]]]).tolist()
        n = sum(p.length for p in own)
        assert n <= 1024
        total, waste = total + n, waste + (0 if n & (n - 1) == 0 else 1024 - n)
    assert total == sum(len(x) for _, x in expected)
    assert waste <= padding * max(total, 1 << 16)


def test_packing_a_table(spark, folder, vocabulary):
    check_packing(table(spark, folder, "documents"), vocabulary)


def test_packing_odd_texts(odd_docs, no_docs, vocabulary):
    check_packing(odd_docs, vocabulary, padding=0.1)
    assert packing.pack(no_docs, vocabulary).count() == 0


def test_blocks_join_without_a_gap(spark, vocabulary, monkeypatch):
    docs = spark.range(300).selectExpr("id as doc_id", "repeat('Some words stand here. ', int(id % 97) * 9) as text").coalesce(1)
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 5000)
    check_packing(docs, vocabulary)


def cost_of(cuts, ends, costs, window):
    at, total = 0, 0.0
    for c in cuts:
        n = c - at
        total += (0 if n & (n - 1) == 0 and n >= 32 else window - n) + packing.SEQUENCE + costs[ends.index(c)]
        at = c
    return total


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 40), st.sampled_from([0.0, 2.0, 24.0])), min_size=1, max_size=11))
def test_cuts_cost_least_of_all(steps):
    ends, costs, window = np.cumsum([n for n, _ in steps]).tolist(), [c for _, c in steps], 64
    tries = []
    for mask in range(1 << (len(ends) - 1)):
        cuts = [e for i, e in enumerate(ends[:-1]) if mask >> i & 1] + [ends[-1]]
        if all(b - a <= window for a, b in zip([0, *cuts], cuts)):
            tries.append(cost_of(cuts, ends, costs, window))
    assert cost_of(packing.best_cuts(ends, costs, window), ends, costs, window) == min(tries)


def test_piece_checksums(spark, folder, vocabulary):
    docs = dict(ids_of(vocabulary, table(spark, folder, "documents").collect()))
    for p in jobs.packed_sequences(spark, folder).collect():
        ids = np.array([*docs[p.doc_id], 0], "<u4")[p.start : p.start + p.length]
        assert p.ids_crc32 == zlib.crc32(ids.tobytes())
