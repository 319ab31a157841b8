"""Packing documents into training sequences without changing their order.

The documents of a partition form one stream of tokens.  Dynamic programming
chooses where to cut it into windows: a window costs its padding and a little
for being one more sequence, a cut inside a document costs a penalty, smaller at
a sentence end than elsewhere.  The best cut before a boundary is the least of a
sliding range of earlier ones, which a monotone queue keeps at its head.  The
stream is worked on in blocks of bounded size, each starting at the last cut
that later tokens can no longer change.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from luxgrid.llm.vocabulary import encoder, read_file, token_ids

#: Costs in tokens of padding: a further sequence, a cut at a sentence end, a cut inside a sentence.
SEQUENCE, SENTENCE, WORD = 16.0, 2.0, 24.0
BLOCK_TOKENS = 1 << 19


def best_cuts(ends: list[int], costs: list[float], window: int) -> list[int]:
    """The cheapest cuts of a stream into windows, from 0 to the last of ``ends``.

    ``ends`` are the places where a cut may fall, ascending and at most
    ``window`` apart; ``costs`` their penalties.  Padding fills a window up to
    ``window``, except at a power of two.
    """
    places = [0, *ends]
    index = {p: i for i, p in enumerate(places)}
    whole = [1 << s for s in range(5, window.bit_length()) if 1 << s < window]
    total, came = [0.0] * len(places), [0] * len(places)
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])  # (cost up to a place + the place, its index), ascending
    for j in range(1, len(places)):
        at = places[j]
        while places[queue[0][1]] < at - window:
            queue.popleft()
        cost, i = queue[0]
        cost += window - at
        for n in whole:
            k = index.get(at - n)
            if k is not None and total[k] < cost:
                cost, i = total[k], k
        total[j] = cost = cost + costs[j - 1] + SEQUENCE
        came[j] = i
        key = cost + at
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = came[j]
    return cuts[::-1]


def boundaries(ids: np.ndarray, doc_ends: np.ndarray, stops: np.ndarray, window: int) -> tuple[list[int], list[float]]:
    """Places where a cut may fall and what it costs there; a stretch without any gets some inside sentences."""
    sentence = np.flatnonzero(stops[ids]) + 1
    ends = np.union1d(np.union1d(sentence, doc_ends), [len(ids)])
    gaps = np.diff(ends, prepend=0)
    far = np.flatnonzero(gaps > window // 8)
    inner = [np.arange(ends[i] - gaps[i] + window // 8, ends[i], window // 8) for i in far]
    inner = np.concatenate(inner) if inner else np.empty(0, np.int64)
    places = np.union1d(ends, inner)
    costs = np.full(len(places), SENTENCE)
    costs[np.searchsorted(places, inner)] = WORD
    costs[np.searchsorted(places, doc_ends)] = 0
    return places.tolist(), costs.tolist()


class Stream:
    """The tokens of one partition that have not been cut yet, and whose they are."""

    def __init__(self, window: int, stops: np.ndarray, first_sequence: int):
        self.window, self.stops, self.sequence = window, stops, first_sequence
        self.parts: list[np.ndarray] = []
        self.docs: list[tuple[object, int, int, int]] = []  # key, tokens of the document, its first one here, how many here
        self.size = 0

    def add(self, key, ids: np.ndarray) -> None:
        self.parts.append(ids)
        self.docs.append((key, len(ids), 0, len(ids)))
        self.size += len(ids)

    def cut(self, last: bool) -> dict[str, list]:
        """Pieces of the sequences that are settled: all of them at the ``last`` call."""
        ids = np.concatenate(self.parts)
        doc_ends = np.cumsum([d[3] for d in self.docs])
        cuts = best_cuts(*boundaries(ids, doc_ends, self.stops, self.window), self.window)
        if not last:  # the final windows may end elsewhere once more tokens follow
            cuts = cuts[: max(1, len(cuts) - 4)]
        done = cuts[-1]
        seq_starts = np.array([0, *cuts[:-1]])
        edges = np.union1d(np.union1d(cuts, doc_ends[doc_ends < done]), [0])
        doc_starts = np.concatenate([[0], doc_ends[:-1]])
        out: dict[str, list] = {n: [] for n in ("key", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids")}
        starts, ends = edges[:-1], edges[1:]
        which, seq = np.searchsorted(doc_ends, starts, side="right"), np.searchsorted(cuts, starts, side="right")
        raw = ids.astype("<u4", copy=False)
        for a, b, d, s in zip(starts.tolist(), ends.tolist(), which.tolist(), seq.tolist(), strict=True):
            key, tokens, first, _ = self.docs[d]
            out["key"].append(key)
            out["start"].append(first + a - int(doc_starts[d]))
            out["length"].append(b - a)
            out["doc_tokens"].append(tokens)
            out["sequence_id"].append(self.sequence + s)
            out["offset"].append(a - int(seq_starts[s]))
            out["token_ids"].append(raw[a:b].tobytes())
        self.sequence += len(cuts)
        rest = int(np.searchsorted(doc_ends, done, side="right"))
        if rest < len(self.docs):
            key, tokens, first, here = self.docs[rest]
            skip = done - int(doc_starts[rest])
            self.docs = [(key, tokens, first + skip, here - skip), *self.docs[rest + 1 :]]
        else:
            self.docs = []
        self.parts, self.size = [ids[done:]] if done < len(ids) else [], len(ids) - done
        return out


def pack(docs: DataFrame, vocabulary: str, window: int = 1024, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents placed in sequences of at most ``window`` tokens.

    One row per piece: ``key``, start and length (in its document's tokens),
    doc_tokens, sequence_id, offset (gapless from 0 in each sequence) and
    token_ids (little-endian unsigned 32-bit).  A document is its tokens by the
    byte-level vocabulary file ``vocabulary`` followed by ``end_id``; a null or
    empty text is the end id alone.  Every token lies in exactly one piece.
    Documents keep the order in which the table is read and each partition is
    packed on its own.  Rows that repeat a key are documents of their own; other
    columns are ignored; an empty table gives no rows.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_file(vocabulary))
    pieces = StructType(
        [docs.schema[key], *[StructField(n, LongType()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")], StructField("token_ids", BinaryType())]
    )
    arrow = to_arrow_schema(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(content.value)
        stops = np.zeros(max(tokens.n_vocab, end_id + 1), bool)
        for i in range(tokens.n_vocab):
            try:
                stops[i] = tokens.decode_single_token_bytes(i).rstrip(b" ").endswith((b".", b"!", b"?", b"\n"))
            except KeyError:
                pass
        stream = Stream(window, stops, TaskContext.get().partitionId() << 33)

        def settled(last: bool) -> pa.RecordBatch:
            out = stream.cut(last)
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(out.values(), arrow, strict=True)], schema=arrow)

        for batch in batches:
            for k, t in zip(batch.column(0), batch.column(1), strict=True):
                ids = token_ids(t.as_py() or "", content.value)
                stream.add(k.as_py(), np.append(ids, np.uint32(end_id)))
                if stream.size >= BLOCK_TOKENS:
                    yield settled(last=False)
        if stream.size:
            yield settled(last=True)

    return docs.select(key, text).mapInArrow(run, pieces)
