"""Exact deduplication by merging runs of text digests in rounds.

Every input partition belongs to one of ``RUNS`` runs.  A run holds one entry
per distinct text: its digest, its size and the row that stays.  In each round
``FAN_IN`` neighbouring runs are merged into one, so a text that is repeated
millions of times has been reduced to a handful of entries before the last
round brings the remaining entries of each digest together.  Only digests
travel, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luxgrid.llm.text import BLANK
from luxgrid.session import materialize

RUNS = 64
FAN_IN = 8
#: What makes two texts equal: SHA-256 of the normalised text, checked by its length and a second hash.
DIGEST = ["text_sha256", "text_length", "text_check"]


def bare_text(text: str = "text") -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), BLANK + "+", "")


def with_digest(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus the digest columns of the bare text."""
    return (
        docs.withColumn("_bare", bare_text(text))
        .withColumn("text_sha256", F.sha2("_bare", 256))
        .withColumn("text_length", F.length("_bare").cast("long"))
        .withColumn("text_check", F.xxhash64("_bare"))
        .drop("_bare")
    )


def merge_runs(rows: DataFrame, order: list[str], runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """One entry per digest: the row that sorts first by ``order`` (as ``best``) and the number of rows.

    The result does not depend on how rows are dealt to runs, so a recomputed
    partition merges to the same entries.
    """
    entries = rows.select(
        (F.spark_partition_id() % runs).alias("run"), *DIGEST, F.struct(*order).alias("best"), F.lit(1).cast("long").alias("group_size")
    )
    best, size = F.min("best").alias("best"), F.sum("group_size").alias("group_size")
    while runs > 1:
        entries = entries.groupBy("run", *DIGEST).agg(best, size)
        entries = entries.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
        runs = -(-runs // fan_in)
    return entries.groupBy(*DIGEST).agg(best, size)


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, keep_id, group_size, kept and the digest columns.

    Of equal texts the one with the most characters stays, then the smallest
    key (a null key sorts first).  A null text equals an empty one.  Rows of
    equal texts that also share the key and the text's length count as copies
    and are all marked alike.  Other
    columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    rows = with_digest(docs.select(F.col(key).alias("_id"), F.col(text).alias("_text")), "_text").select(
        "_id", (-F.length(F.coalesce("_text", F.lit("")))).alias("_shortness"), *DIGEST
    )
    rows = materialize(rows, "text-digests")
    groups = materialize(merge_runs(rows, ["_shortness", "_id"]), "text-groups")
    joined = rows.join(groups, DIGEST)
    return joined.select(
        F.col("_id").alias(key),
        F.col("best._id").alias("keep_id"),
        "group_size",
        (F.col("_id").eqNullSafe(F.col("best._id")) & (F.col("_shortness") == F.col("best._shortness"))).alias("kept"),
        *DIGEST,
    )
