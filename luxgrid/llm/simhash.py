"""Near-duplicate documents by SimHash fingerprints compared in tiles.

Equal fingerprints are compared once, whatever the number of their documents.
The distinct ones are dealt to tiles by the population counts of their four
quarters.  Two fingerprints differ in at least as many bits as their counts
differ, so tiles whose counts differ by more than the radius are never
compared.  Within the remaining tile pairs every fingerprint meets every other,
as exclusive-or and bit count over whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luxgrid.llm.components import components
from luxgrid.session import materialize

SHINGLE, RADIUS, SEED = 3, 3, 42
#: Fingerprints of one tile that are compared as one array.
TILE_ROWS = 4096
QUARTERS, QUARTER_BITS = 4, 16


def fingerprint_of(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line, width = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    n, digest = len(words) - width + 1, xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in spans), np.uint64, n)
    # bits are summed in bytes, 255 hashes at a time
    padded = np.zeros(-(-n // 255) * 255, "<u8")
    padded[:n] = hashes
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 255, 64)
    votes = np.add.reduce(bits, axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprint(text: str, shingle: int = SHINGLE) -> Column:
    """SimHash of a text column as long: words between ASCII white space, A-Z in lower case, shingles hashed by XXH64.

    A bit is set if it is set in over half the hashes, repeats included.  Fewer
    words than a shingle are one shingle; null, or no words, gives 0.
    """

    @F.pandas_udf("long")
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return column(F.col(text))


def close_pairs(a: np.ndarray, b: np.ndarray, radius: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what lies within ``radius`` bits in two arrays, at most one for each fingerprint.

    Every close pair is found; of a group of many mutually close ones only links
    to its first member are returned, which connect the same fingerprints.
    """
    both = a if same else np.concatenate([a, b])
    shift = 0 if same else len(a)
    root = np.arange(len(both))
    for at in range(0, len(a), 128):
        i, j = np.nonzero(np.bitwise_count(a[at : at + 128, None] ^ b[None, :]) <= radius)
        i, j = i + at, j + shift
        while len(i):
            x, y = root[i], root[j]
            open_ = x != y
            i, j, x, y = i[open_], j[open_], x[open_], y[open_]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := root[root], root):
                root = up
    moved = np.flatnonzero(root != np.arange(len(root)))
    return both[moved], both[root[moved]]


def links_within(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) connecting distinct fingerprints (``fingerprint``: long) that differ in at most ``radius`` bits."""
    mask = (1 << QUARTER_BITS) - 1
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", QUARTER_BITS * q).bitwiseAND(F.lit(mask))) for q in range(QUARTERS)]
    base = QUARTER_BITS + 1 + 2 * radius  # room for neighbours beyond either end
    tile = sum((c + radius) * base**q for q, c in enumerate(counts))
    tiled = prints.select("fingerprint", tile.cast("long").alias("tile"))
    # at most 17**4 tiles exist, whatever the number of fingerprints
    sizes = F.broadcast(tiled.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("slots")))
    slot = F.pmod(F.xxhash64("fingerprint"), F.col("slots"))
    arrays = tiled.join(sizes, "tile").groupBy("tile", slot.alias("slot")).agg(F.collect_list("fingerprint").alias("prints"))
    arrays = materialize(arrays, "fingerprint-tiles")

    steps = [s for s in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, s)) <= radius]
    onward = sorted({v for s in steps if (v := sum(d * base**q for q, d in enumerate(s))) >= 0})
    # a popular tile has many slots: they are paired by name, and each pair then fetches its two arrays
    slots = arrays.select("tile", "slot")
    near = slots.withColumn("step", F.explode(F.array(*[F.lit(v).cast("long") for v in onward]))).withColumn("other", F.col("tile") + F.col("step"))
    near = near.join(slots.select(F.col("tile").alias("other"), F.col("slot").alias("other_slot")), "other").where("step > 0 or slot <= other_slot")
    others = arrays.select(F.col("tile").alias("other"), F.col("slot").alias("other_slot"), F.col("prints").alias("other_prints"))
    pairs = near.join(arrays, ["tile", "slot"]).join(others, ["other", "other_slot"])
    pairs = pairs.select("prints", "other_prints", ((F.col("step") == 0) & (F.col("slot") == F.col("other_slot"))).alias("same"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, starts = [], []
            left, right = batch.column(0), batch.column(1)
            for i, same in enumerate(batch.column(2).to_pylist()):
                a, b = (c[i].values.to_numpy().view(np.uint64) for c in (left, right))
                x, y = close_pairs(a, b, radius, same)
                ends.append(x.view(np.int64))
                starts.append(y.view(np.int64))
            if ends:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ends)), pa.array(np.concatenate(starts))], names=["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, fingerprint (long) and component_id, the smallest key reachable over links.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits.  Texts without words have fingerprint 0 and are linked like any
    other.  A null key is in its component but never names it.  Rows that repeat
    a key stay rows of their own; other columns are ignored; an empty table
    gives an empty result.
    """
    rows = docs.select(F.col(key).alias("_id"), fingerprint(text, shingle).alias("fingerprint"))
    rows = materialize(rows, "fingerprints")
    prints = materialize(rows.groupBy("fingerprint").agg(F.min("_id").alias("least")), "distinct-fingerprints")
    found = components(links_within(prints, radius))
    rooted = prints.join(found, prints["fingerprint"] == found["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("root")
    )
    rooted = materialize(rooted, "fingerprint-roots")
    names = materialize(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "component-names")
    named = materialize(rooted.join(names, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return rows.join(named, "fingerprint").select(F.col("_id").alias(key), "fingerprint", "component_id")
