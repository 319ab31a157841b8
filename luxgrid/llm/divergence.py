"""How much the wording of sources differs, from others of their language and from the language as a whole.

The counts form a sparse table of terms by sources.  It is cut by term into
blocks of bounded size, and each block gives its part of all distances of a
language by multiplying rows: a source walks over its terms, and each term's
list of sources adds to one dense array with a place for every peer.  Terms
that one or both sources lack are settled by their common base value, so no
pair of list entries leaves a task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from luxgrid.llm.text import parts
from luxgrid.session import materialize

#: Terms are runs of letters and of anything beyond ASCII.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Bytes of distinct terms that a task counts before it hands them on.
COUNTED_BYTES = 64_000_000
#: Counts in one block of the table.
BLOCK_ENTRIES = 200_000
COUNTS = "lang string, source string, term string, docs long, occurrences long"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences per language, source and term, from batches of lang, source and text."""
    held, counts, docs = 0, {}, {}

    def batches_of_counts() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            terms, n, own = list(found), list(found.values()), docs[lang, source]
            for at in range(0, len(terms), 50_000):
                some = terms[at : at + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(some)), pa.array([source] * len(some)), pa.array(some, pa.binary()).cast(pa.string()),
                     pa.array([own[t] for t in some], pa.int64()), pa.array(n[at : at + 50_000], pa.int64())],
                    names=["lang", "source", "term", "docs", "occurrences"],
                )

    for batch in batches:
        for lang, source, text in zip(*batch.columns, strict=True):
            group = lang.as_py(), source.as_py()
            found, seen = counts.setdefault(group, Counter()), set()
            for part in parts(text.as_py()):
                terms = TERM.findall(part.encode().lower())
                found.update(terms)
                seen.update(terms)
            own = docs.setdefault(group, Counter())
            new = [t for t in seen if t not in own]
            held += 100 * len(new) + sum(map(len, new))
            own.update(seen)
            if held > COUNTED_BYTES:
                yield from batches_of_counts()
                held, counts, docs = 0, {}, {}
    yield from batches_of_counts()


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared difference over sum, rounded down."""
    return (p - q) * (p - q) // (p + q)


def block_distances(peers: np.ndarray, terms: np.ndarray, shares: np.ndarray, base: np.ndarray) -> Iterator[np.ndarray]:
    """For each peer its distances to all peers, summed over the terms of a block.

    ``peers``, ``terms`` (numbers from 0) and ``shares`` list the terms that
    peers have; ``base`` is each peer's share of a term that it lacks.
    """
    by_term = np.argsort(terms, kind="stable")
    peers, terms, shares = peers[by_term], terms[by_term], shares[by_term]
    n_terms = int(terms[-1]) + 1 if len(terms) else 0
    first = np.searchsorted(terms, np.arange(n_terms + 1))
    by_peer = np.argsort(peers, kind="stable")
    own_first = np.searchsorted(peers[by_peer], np.arange(len(base) + 1))
    own_terms = np.diff(own_first)
    # how often a peer has a share: what a term adds where the other lacks it depends on nothing else
    levels, times = np.unique(np.stack([peers, shares]), axis=1, return_counts=True)
    level_first = np.searchsorted(levels[0], np.arange(len(base) + 1))
    for g in range(len(base)):
        both = distance(base[g], base)
        total = both * (n_terms - own_terms[g] - own_terms)
        np.add.at(total, levels[0], distance(base[g], levels[1]) * times)
        for at in range(level_first[g], level_first[g + 1]):
            total += distance(levels[1, at], base) * times[at]
        mine = by_peer[own_first[g] : own_first[g + 1]]
        sizes = first[terms[mine] + 1] - first[terms[mine]]
        entries = np.arange(sizes.sum()) + np.repeat(first[terms[mine]] - np.cumsum(sizes) + sizes, sizes)
        ours, theirs, other = np.repeat(shares[mine], sizes), shares[entries], peers[entries]
        shared = distance(ours, theirs) - distance(ours, base[other]) - distance(base[g], theirs) + both[other]
        np.add.at(total, other, shared)
        yield total


def _pairs(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances of all sources within one block: rows without a term give the sources and their base shares."""
    rows = pa.Table.from_batches(batches)
    lacking = pc.is_null(rows["term"])
    sources, entries = rows.filter(lacking), rows.filter(pc.invert(lacking))
    names = sources["source"].combine_chunks()
    peers = pc.index_in(entries["source"], value_set=names).to_numpy().astype(np.int64)
    terms = entries["term"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    found = block_distances(peers, terms, entries["share"].to_numpy(), sources["share"].to_numpy())
    for g, values in enumerate(found):
        others = np.arange(len(names)) != g
        n = len(names) - 1
        columns = [pa.repeat(key[0], n), pa.repeat(names[g], n), names.filter(pa.array(others)), pa.array(values[others])]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "item", "value"])


def _share(count: Column, total: Column) -> Column:
    """Parts per billion of ``total`` that ``count`` is, rounded down, plus 1; exact for any counts."""
    exact = count.cast("decimal(19,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", exact, total.cast("decimal(19,0)"))


def _ranked(found: DataFrame, part: str, at_most: int | None = None) -> DataFrame:
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = found.withColumn("rank", F.row_number().over(best))
    ranked = ranked if at_most is None else ranked.where(F.col("rank") <= at_most)
    return ranked.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def audit_sources(docs: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    ``docs`` has text, lang and source, null meaning empty; other columns are
    ignored, and rows that repeat a document are documents of their own.  Terms
    are runs of letters (A-Z lower-cased) and of characters beyond ASCII; a
    language keeps those that at least ``least_docs`` of its documents hold.
    Each source, like each language, gives every kept term a smoothed share in
    parts per billion.  Two shares differ by their squared difference over
    their sum, rounded down.

    Returns lang, source, part, item, value, rank (from 1, largest value first,
    ties to the smaller item).  Part ``pair`` has every other source of the
    language with the difference summed over all terms (0 if none is kept);
    part ``term`` has the ``top_terms`` terms that a source uses more than its
    language does, by their difference.  A language with one source has no pairs;
    an empty table gives no rows.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    docs = docs.select(text("lang"), text("source"), text("text"))
    counted = docs.mapInArrow(count_terms, COUNTS).repartition("lang", "term")
    counted = counted.groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("occurrences").alias("count"))
    term = Window.partitionBy("lang", "term")
    counted = counted.withColumn("lang_docs", F.sum("docs").over(term)).where(F.col("lang_docs") >= least_docs)
    leads = F.col("source") == F.min("source").over(term)  # one row of each term
    kept = counted.select("lang", "term", "source", "count", F.sum("count").over(term).alias("lang_count"), leads.alias("leads"))
    kept = materialize(kept, "term-counts")

    langs = kept.groupBy("lang").agg(
        F.count_if("leads").alias("terms"), F.sum("count").alias("lang_total"), F.ceil(F.count("*") / BLOCK_ENTRIES).alias("blocks")
    )
    sources = docs.select("lang", "source").distinct()
    sources = sources.join(kept.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
    sources = materialize(sources.fillna({"terms": 0, "total": 0, "lang_total": 0, "blocks": 1}), "source-totals")

    smoothed = lambda count, total: _share(F.col(count) + 2, F.col(total) + 2 * F.col("terms"))
    entries = kept.join(sources, ["lang", "source"]).withColumn("share", smoothed("count", "total"))
    block = F.pmod(F.xxhash64("term"), "blocks")
    base = F.when(F.col("terms") > 0, _share(F.lit(2), F.col("total") + 2 * F.col("terms"))).otherwise(1)
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    table = entries.select("lang", block.alias("block"), "source", "term", "share").unionByName(
        sources.select("lang", everywhere.alias("block"), "source", F.lit(None).cast("string").alias("term"), base.alias("share"))
    )
    pairs = table.groupBy("lang", "block").applyInArrow(_pairs, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    usual = smoothed("lang_count", "lang_total")
    difference = F.expr("(share - usual) * (share - usual) div (share + usual)")
    typical = entries.withColumn("usual", usual).where("share > usual").select("lang", "source", F.col("term").alias("item"), difference.alias("value"))
    return _ranked(pairs, "pair").unionByName(_ranked(typical, "term", top_terms))
