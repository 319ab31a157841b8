"""Keyed merges on immutable DataFrames.

A merge is an anti-join of the target against the source keys followed by a
union, so it is one shuffle on the key and needs no table format.  Keys are
compared null-safely, so a null key value is a value of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from luxgrid.session import checkpoint_root


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``source``, plus the rows of ``target`` whose key is not in ``source``.

    ``source`` must hold at most one row per key.  Applying the same source
    twice gives the same result (idempotent).
    """
    src_keys = source.select(*keys).distinct()
    kept = target.join(src_keys, _null_safe_on(target, src_keys, keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def last_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row that sorts last by ``order`` (ties: any).

    Uses ``max_by`` over a struct, which aggregates partially before the
    shuffle, so a hot key is pre-combined on every map task.
    """
    cols = [c for c in df.columns]
    packed = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*order)
    out = df.groupBy(*keys).agg(F.max_by(packed, ordering).alias("_row"))
    return out.select("_row.*")


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row that sorts first by ``order``."""
    cols = [c for c in df.columns]
    packed = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*order)
    out = df.groupBy(*keys).agg(F.min_by(packed, ordering).alias("_row"))
    return out.select("_row.*")


def computed_once(df: DataFrame, kept: Sequence[str], computed: Sequence[Column]) -> DataFrame:
    """Columns ``kept`` and ``computed``, of which the second are worked out once per row.

    A filter on a plain projection moves below it and repeats the expressions it
    names, as often as they refer to each other.  It can't move below a generator.
    """
    return df.select(*kept, F.inline(F.array(F.struct(*computed))))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_no") -> DataFrame:
    """0-based position of every row in a total order, computed without a single-task window.

    The sorted data is checkpointed so its range partitions are fixed; each
    row's position is the row count of the partitions before it (one small
    row per partition, broadcast) plus its offset within its own partition.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    pos = F.col("_off") + F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return tagged.join(F.broadcast(offsets), "_pid").withColumn(name, pos).drop("_pid", "_mid", "_off")
