"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder): ``docs`` is what the stage
before it kept, ``folder`` holds the other tables.  All but the last return the
columns of ``documents``.  Rows that share a doc_id and text are one document:
one of them stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from luxgrid.llm import exact_dedup, jobs, mixing, packing, quality, simhash
from luxgrid.llm.text import matching, table
from luxgrid.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = jobs.quality_model(spark, folder, docs)
    return docs.where(quality.quality_score(model) >= jobs.GOOD)


def _packed(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one, out of the way of the columns that a stage adds."""
    return F.struct(*[docs[c] for c in docs.columns]).alias("doc")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts: the longest, then the one with the smallest id.

    Texts of one id and length that differ in white space only are told apart by
    their characters' order.
    """
    stays = exact_dedup.find_copies(docs).where("kept").select("doc_id", F.col("text_sha256").alias("sha")).distinct()
    known = docs.select(_packed(docs), "doc_id", F.sha2(exact_dedup.bare_text(), 256).alias("sha"))
    once = Window.partitionBy("doc_id", "sha").orderBy(F.desc(F.length("doc.text")), "doc.text", F.xxhash64("doc"))
    found = matching(known, stays, ["doc_id", "sha"]).withColumn("copy", F.row_number().over(once))
    return found.where("copy = 1").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, a null id last.

    Different texts may share an id, so documents are told apart by id and text.
    """
    identity = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    known = docs.select(_packed(docs), "text", identity.alias("identity"))
    stays = simhash.near_duplicates(known, key="identity").where("identity = component_id").select("identity")
    return matching(known, stays, ["identity"]).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as many times as the mix of sources takes it."""
    taken = mixing.document_copies(docs).select(F.col("_id"), F.col("source").alias("_source"), "_text", "_each", "_more").where("_each + _more > 0")
    known = docs.select(_packed(docs), "doc_id", "source", F.xxhash64("text").alias("hash"))
    equal = Window.partitionBy("doc_id", "source", "hash").orderBy(F.xxhash64("doc"))
    known = known.withColumn("number", F.row_number().over(equal))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")) & (F.col("hash") == F.col("_text"))
    found = known.join(taken, same).withColumn("copies", mixing.copies_of(F.col("number"))).where("copies > 0")
    repeats = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return found.select("doc", repeats).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens."""
    return packing.pack(docs, jobs.vocabulary_path())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``; what each keeps is written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
