"""Ingest jobs: validation and landing, unnesting into readings, and data-quality reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid import schemas as S
from luxgrid.functions import times as T
from luxgrid.operators import coverage as cov
from luxgrid.operators import ingest as ing
from luxgrid.plans import defaults as D
from luxgrid.session import ensure_utc, materialize, scratch_path
from luxgrid.sources import tables
from luxgrid.sources.storage import AppendTable, run_id

RAW_LANDED = S.extend(S.RAW_MESSAGES, ("ingest_date", S.DATE))
READINGS_TABLE = S.extend(S.READINGS, ("last_updated", S.TimestampType()), ("reading_day", S.DATE))
REJECTS = S._s(("message_id", S.StringType()), ("pos", S.IntegerType()), ("ingestion_time", S.TimestampType()), ("sensor_id", S.StringType()), ("reason", S.StringType()))


# --- jobs -----------------------------------------------------------------

def land_messages(spark: SparkSession, source_dir: str, table_path: str, quarantine_path: str, checkpoint_path: str, file_glob: str = "*.parquet") -> None:
    """Stream landed bodies into the raw table, partitioned by UTC ingestion day.

    Accepted bodies (objects wrapped in an array) go to ``table_path`` and
    rejected ones with their reason to ``quarantine_path``.  Both are file
    sinks with their own checkpoints, so a restart lands no row twice and
    misses none.  Runs until the source is drained (``availableNow``).
    """
    ensure_utc(spark)
    stream = spark.readStream.schema(S.RAW_MESSAGES).option("pathGlobFilter", file_glob).parquet(source_dir)
    checked = ing.validate_payloads(stream).withColumn("ingest_date", F.to_date("ingestion_time"))
    good = checked.where("accepted").select("message_id", "data", "ingestion_time", "ingest_date")
    bad = checked.where("not accepted").select("message_id", "ingestion_time", "reject_reason", "ingest_date")
    q1 = (
        good.writeStream.format("parquet").option("checkpointLocation", os.path.join(checkpoint_path, "raw"))
        .partitionBy("ingest_date").trigger(availableNow=True).start(table_path)
    )
    q2 = (
        bad.writeStream.format("parquet").option("checkpointLocation", os.path.join(checkpoint_path, "quarantine"))
        .trigger(availableNow=True).start(quarantine_path)
    )
    q1.awaitTermination()
    q2.awaitTermination()


def read_raw(spark: SparkSession, table_path: str, now, days: int = D.RETENTION_DAYS) -> DataFrame:
    """The raw table with retention applied as a partition filter (old days are never scanned)."""
    raw = spark.read.schema(RAW_LANDED).parquet(table_path)
    cutoff = F.date_sub(F.to_date(T.lit_ts(now)), days)
    return raw.where(F.col("ingest_date").isNull() | (F.col("ingest_date") >= cutoff))


def unnest_runs(spark: SparkSession, raw: DataFrame, runs, table_path: str) -> DataFrame:
    """Scheduled unnesting: each run appends readings of bodies landed after the table's cursor.

    The cursor is the greatest ingestion_time that earlier runs appended, so a
    run that stopped half-way is repeated from where it began.  Elements that do
    not convert go to the reject table of the first run that sees them.  A run
    already recorded is skipped, so a restart repeats nothing.  Readings are
    stored by run and by the UTC day of measurement.
    """
    ensure_utc(spark)
    readings = AppendTable(spark, os.path.join(table_path, "readings"), READINGS_TABLE, ["reading_day"])
    rejects = AppendTable(spark, os.path.join(table_path, "rejects"), REJECTS)
    runs = sorted(T.to_datetime(x) for x in runs)
    for i, r in enumerate(runs):
        rid = run_id(i, r)
        if readings.done(rid):
            continue
        visible = raw.where(F.col("ingestion_time") <= T.lit_ts(r))
        new = ing.new_messages(visible, readings.before(rid))
        elements = materialize(ing.sorted_elements(tables.dealt_out(new)), "elements")
        # messages without a reading do not move the cursor, so an earlier run may have seen them
        unseen = elements.where(F.col("ingestion_time") > T.lit_ts(runs[i - 1])) if i else elements
        rejects.append(unseen.where("kind = 'reject' AND reason IS NOT NULL"), rid)
        unnested = elements.where("kind = 'reading'").withColumn("last_updated", T.lit_ts(r))
        readings.append(unnested.withColumn("reading_day", F.to_date("timestamp")), rid)
    return readings.read()


# --- runs over a folder of tables ----------------------------------------

def validate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return ing.validate_payloads(tables.device_messages(spark, folder))


def ingest_device_posts(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    base = scratch_path(spark, "ingest")
    for _ in range(2):  # the second pass resumes from the checkpoint and lands nothing new
        land_messages(
            spark, folder, os.path.join(base, "raw"), os.path.join(base, "quarantine"), os.path.join(base, "_checkpoints"),
            "device_messages.parquet",
        )
    return read_raw(spark, os.path.join(base, "raw"), D.NOW).select("message_id", "data", "ingestion_time", "ingest_date")


def retain_raw(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return ing.retain_raw(tables.device_messages(spark, folder), D.NOW, D.RETENTION_DAYS)


def explode_readings(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return ing.explode_readings(tables.device_messages(spark, folder))


def new_messages(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    msgs = tables.device_messages(spark, folder)
    target = ing.explode_readings(msgs.where(F.col("ingestion_time") <= T.lit_ts(D.CUTOFF)))
    return ing.new_messages(msgs, target)


def unnest_new_messages(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    msgs = tables.device_messages(spark, folder)
    out = unnest_runs(spark, msgs, D.RUN_TIMES, scratch_path(spark, "unnest"))
    return out.select("message_id", "pos", "sensor_id", "sensor_set_id", "timestamp", "light_intensity", "ingestion_time", "last_updated")


def reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return ing.reject_reasons(tables.device_messages(spark, folder))


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return ing.redelivery_report(tables.device_messages(spark, folder))


def clock_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return ing.clock_skew_report(ing.explode_readings(tables.device_messages(spark, folder)))


def lateness_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return ing.lateness_quantiles(ing.explode_readings(tables.device_messages(spark, folder)))


def distinct_sensors_per_site_day(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return ing.distinct_sensors_per_site_day(ing.explode_readings(tables.device_messages(spark, folder)))


def registry_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    readings = ing.explode_readings(tables.device_messages(spark, folder))
    return ing.registry_mismatch(readings, tables.sensors(spark, folder))


def minute_gaps(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    readings = ing.explode_readings(tables.device_messages(spark, folder))
    return cov.minute_gaps(readings, tables.sensors(spark, folder), tables.sites(spark, folder))


def sensor_site_history(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return cov.sensor_site_history(ing.explode_readings(tables.device_messages(spark, folder)))
