"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from luxgrid.session import materialize


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for every node of ``links`` (a, b: long) but the components' own smallest.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger ones, then to its smaller ones.  Links shrink to
    stars around the smallest nodes in a number of rounds that grows with the
    logarithm of a component's length.  The links are read from written tables
    on both sides of each join, so Spark can split a node with very many links.
    Self-links and repeated links are harmless; links with a null end are left out.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links, "links")
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least-neighbours")
        outward = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        outward = materialize(outward.distinct(), "links")
        least = materialize(outward.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
        inward = outward.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialize(inward.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
