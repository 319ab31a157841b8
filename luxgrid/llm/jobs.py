"""The training-data operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.llm import divergence, exact_dedup, exact_topk, language, licenses, mixing, packing, quality, simhash, token_counts, warc, word_pieces
from luxgrid.llm.text import table
from luxgrid.session import scratch_path

VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
#: A document from this score on counts as good.
GOOD = 0.3
TOKEN_LIMIT = 512


def vocabulary_path(name: str = VOCABULARY) -> str:
    """A vocabulary file, by default the byte-level one, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by its key; null for a null key."""
    return F.crc32(F.col(key).cast("string")) % folds


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors with the largest inner products for every 50th vector."""
    vectors = table(spark, folder, "embeddings")
    return exact_topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which of each group stays."""
    return exact_dedup.find_copies(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken so that sources meet their shares of words."""
    return mixing.mix(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of each document stand in training sequences of 1024."""
    pieces = packing.pack(table(spark, folder, "documents"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    counted = docs.withColumn("n_tokens", token_counts.token_count(spark, vocabulary_path()))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names, and where its plain licence phrases stand."""
    found = licenses.scan_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    starts = F.transform("phrases", lambda p: p["first"])
    names = lambda found: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(found, lambda p: p["label"]))))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        names(F.col("phrases")).alias("base_labels"),
        names(F.concat("phrases", "detections")).alias("labels"),
        "score",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    profiles = language.learn_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page after a round trip through web archives that store equal payloads once."""
    path = scratch_path(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    found = warc.captures(warc.read_records(spark, path, payloads=False))
    return found.select(
        F.col("metadata.notes")["page"].cast("long").alias("page_id"),
        F.col("response.bytes").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.col("metadata.notes")["revisits"].cast("long").alias("refers_to"),
    )


def quality_model(spark: SparkSession, folder: str, docs: DataFrame) -> quality.Model:
    """The classifier fitted on ``docs``, but for the fifth of the labels that is held out."""
    labels = table(spark, folder, "labels")
    return quality.train(docs, labels.where(fold("doc_id", 5) != 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one."""
    docs = table(spark, folder, "documents")
    score = quality.quality_score(quality_model(spark, folder, docs))
    scored = docs.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the wording of each source is from others of its language, and which terms mark it."""
    return divergence.audit_sources(table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text that they give back."""
    path = vocabulary_path(WORD_VOCABULARY)
    found = table(spark, folder, "documents").select("doc_id", word_pieces.round_trip(spark, path).alias("found"))
    n_tokens = F.floor(F.octet_length("found.ids") / 4).cast("long")
    return found.select(
        "doc_id", n_tokens.alias("n_tokens"), F.sha2("found.ids", 256).alias("ids_sha256"), F.sha2("found.decoded", 256).alias("decoded_sha256")
    )
