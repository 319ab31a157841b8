"""Alerting jobs: status routing, the notification outbox, liveness metrics and outages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from luxgrid.operators import alerts as al
from luxgrid.operators import coverage as cov
from luxgrid.operators import ingest as ing
from luxgrid.operators import state as st
from luxgrid.plans import defaults as D
from luxgrid.session import ensure_utc, scratch_path
from luxgrid.sources import tables

CLASSIFIED_COLUMNS = ["message_id", "ingestion_time", "pos", "kind", "log_name", "sensor_id", "sensor_set_id", "status"]
OUTBOX_COLUMNS = ["message_id", "ingestion_time", "pos", "channel", "kind", "sensor_id", "sensor_set_id", "title", "body"]


def classified(messages: DataFrame) -> DataFrame:
    """Routed elements of every landing."""
    return al.classify_status(st.message_values(messages))


def route_status(spark: SparkSession, messages: DataFrame, out: str) -> DataFrame:
    """Classify every delivered element; write the outbox, the status log and the ping summaries.

    A bad status affects only its own element.  Runs independently of the
    state writes.  Returns the outbox.
    """
    ensure_utc(spark)
    classified(messages).write.mode("overwrite").parquet(os.path.join(out, "classified"))
    c = spark.read.parquet(os.path.join(out, "classified"))
    al.notification_rows(c).select(*OUTBOX_COLUMNS).write.mode("overwrite").parquet(os.path.join(out, "outbox"))
    al.status_log(c).write.mode("overwrite").parquet(os.path.join(out, "status_log"))
    al.ping_summary(c, st.landing_counts(messages)).write.mode("overwrite").parquet(os.path.join(out, "ping_summary"))
    return spark.read.parquet(os.path.join(out, "outbox"))


def _msgs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return tables.device_messages(spark, folder)


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    msgs = _msgs(spark, folder)
    return al.ping_summary(classified(msgs), st.landing_counts(msgs))


def classify_status(spark: SparkSession, folder: str) -> DataFrame:
    return classified(_msgs(spark, folder)).select(*CLASSIFIED_COLUMNS)


def notification_rows(spark: SparkSession, folder: str) -> DataFrame:
    return al.notification_rows(classified(_msgs(spark, folder))).select(*OUTBOX_COLUMNS)


def ping_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(spark, folder)


def ping_counts(spark: SparkSession, folder: str) -> DataFrame:
    return al.ping_counts(_summary(spark, folder))


def data_point_counts(spark: SparkSession, folder: str) -> DataFrame:
    return al.data_point_counts(_summary(spark, folder))


def sensor_outages(spark: SparkSession, folder: str) -> DataFrame:
    return al.sensor_outages(_summary(spark, folder), D.NOW, D.OUTAGE_GAP_SECONDS)


def route_status_messages(spark: SparkSession, folder: str) -> DataFrame:
    return route_status(spark, _msgs(spark, folder), scratch_path(spark, "alerts"))


def outage_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Outages up to the last landing, and the minutes of each that late readings fill in."""
    msgs = _msgs(spark, folder)
    now = tables.last_landing(msgs)
    outages = al.sensor_outages(_summary(spark, folder), now, D.OUTAGE_GAP_SECONDS)
    return cov.outage_coverage(outages, ing.explode_readings(msgs), now)
