"""Exact inner-product search by length buckets.

The vectors are dealt to stripes of bounded size, the queries to blocks, and
every block meets every stripe once.  Inside a stripe the vectors are sorted by
length and cut into buckets.  A bucket is visited with what each query has found
so far: its k-th best score, divided by the lengths of the query and of the
bucket's longest vector, is the cosine that a vector there must reach.  Above 1
no vector of the bucket can enter; a high cosine allows pruning by the query's
largest coordinate; a low one prunes by length alone.  What is left is verified
with whole inner products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from luxgrid.session import materialize

STRIPE_ROWS = 1024
BLOCK_ROWS = 1024
BUCKET_ROWS = 128
#: From this local cosine on, a bucket is pruned by coordinate.
SHARP = 0.8


def integer_vectors(df: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``_id`` and ``_v``, the components as floor(scale * x); rows with a null id or a null, NaN or infinite component are left out."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return df.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & ~bad).select(
        F.col(key).cast("long").alias("_id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("_v")
    )


def _matrix(t: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = t.column("_id").to_numpy()
    flat = t.column("_v").combine_chunks()
    flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
    return ids, flat.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def search_stripe(q_ids: np.ndarray, q: np.ndarray, v_ids: np.ndarray, v: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores (queries x k) of the best vectors; a place without a vector has score -inf."""
    q_len, v_len = np.linalg.norm(q, axis=1), np.linalg.norm(v, axis=1)
    order = np.argsort(-v_len, kind="stable")
    v_ids, v, v_len = v_ids[order], v[order], v_len[order]
    best = np.full((len(q), k), -np.inf)
    who = np.full((len(q), k), np.iinfo(np.int64).max)
    for at in range(0, len(v), BUCKET_ROWS):
        b_ids, b, b_len = v_ids[at : at + BUCKET_ROWS], v[at : at + BUCKET_ROWS], v_len[at : at + BUCKET_ROWS]
        least = best[:, -1]
        reach = q_len * b_len[0]
        open_to = np.flatnonzero(least <= reach * (1 + 1e-9))
        if not len(open_to):
            continue
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(reach[open_to] > 0, least[open_to] / reach[open_to], -np.inf)
        scores = np.full((len(open_to), len(b)), -np.inf)
        low = cosine < SHARP
        wide = open_to[low]
        if len(wide):
            # by length: vectors shorter than the shortest that any of these queries still admits cannot enter
            with np.errstate(divide="ignore", invalid="ignore"):
                shortest = np.where(q_len[wide] > 0, least[wide] / q_len[wide], -np.inf).min()
            n = int(np.count_nonzero(b_len >= shortest * (1 - 1e-9)))
            scores[np.flatnonzero(low), :n] = q[wide] @ b[:n].T
        for row in np.flatnonzero(~low):
            i, c = open_to[row], min(cosine[row], 1.0)
            f = int(np.argmax(np.abs(q[i])))
            qf = q[i, f] / q_len[i]
            slack = np.sqrt(max(0.0, (1 - c * c) * (1 - qf * qf))) + 1e-9
            with np.errstate(divide="ignore", invalid="ignore"):
                bf = b[:, f] / b_len
            # a unit vector within the cosine of the query has this coordinate near the query's
            near = (bf >= qf * c - slack) if qf > 0 else (bf <= qf * c + slack)
            scores[row, near] = b[near] @ q[i]
        scores[q_ids[open_to][:, None] == b_ids[None, :]] = -np.inf
        all_scores = np.hstack([best[open_to], scores])
        all_ids = np.hstack([who[open_to], np.broadcast_to(b_ids, scores.shape)])
        first = np.lexsort((all_ids, -all_scores), axis=-1)[:, :k]
        best[open_to] = np.take_along_axis(all_scores, first, axis=1)
        who[open_to] = np.take_along_axis(all_ids, first, axis=1)
    return who, best


def top_k(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """For each query its ``k`` largest integer inner products: query_id, rank (from 1), ``key``, score.

    Components become floor(scale * x).  Ties go to the smaller id.  A vector
    never answers a query of its own id.  Rows with a null id, or with a null or
    non-finite vector or component, take no part; vectors of another dimension
    than the query's are not compared with it.  Queries that share an id are one
    query: each of their vectors is searched, and a found vector counts once,
    with its best score.  Scores are exact while they stay
    below 2**53.  Fewer than ``k`` vectors give fewer rows; other columns are ignored.
    """
    base = materialize(integer_vectors(vectors, key, vector, scale).withColumn("_dim", F.size("_v")), "search-vectors")
    asked = integer_vectors(queries, key, vector, scale).dropDuplicates(["_id", "_v"]).withColumn("_dim", F.size("_v")).withColumn("_which", F.xxhash64("_v"))
    n_stripes = -(-max(1, base.count()) // STRIPE_ROWS)
    n_blocks = -(-max(1, asked.count()) // BLOCK_ROWS)
    spread = lambda n: F.pmod(F.xxhash64("_id"), F.lit(n)).cast("int")
    others = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stripes = base.withColumn("_stripe", spread(n_stripes)).withColumn("_block", others(n_blocks))
    blocks = asked.withColumn("_block", spread(n_blocks)).withColumn("_stripe", others(n_stripes))
    meet = ["_dim", "_stripe", "_block"]
    schema = pa.schema([("query_id", pa.int64()), ("_which", pa.int64()), ("_id", pa.int64()), ("score", pa.int64())])

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        if not asked.num_rows or not there.num_rows:
            return schema.empty_table()
        q_ids, q = _matrix(asked)
        who, best = search_stripe(q_ids, q, *_matrix(there), k)
        found = np.isfinite(best)
        times = found.sum(axis=1)
        return pa.table([np.repeat(q_ids, times), np.repeat(asked.column("_which").to_numpy(), times), who[found], best[found].astype(np.int64)], schema=schema)

    found = blocks.groupBy(*meet).cogroup(stripes.groupBy(*meet)).applyInArrow(search, "query_id long, _which long, _id long, score long")
    one_vector = Window.partitionBy("query_id", "_which").orderBy(F.desc("score"), "_id")
    found = found.withColumn("_place", F.row_number().over(one_vector)).where(F.col("_place") <= k)
    # rows of the searched table may share an id too: the first of them for one vector meets the first for another
    turn = F.row_number().over(Window.partitionBy("query_id", "_which", "_id").orderBy(F.desc("score")))
    found = found.withColumn("_turn", turn).groupBy("query_id", "_id", "_turn").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", F.col("_id").alias(key), "score")
