"""Parquet tables of a data folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.functions import times as T


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


#: Session setting: how many partitions message bodies are dealt to before parsing; unset, the scan's own splits are kept.
MESSAGE_PARTITIONS = "luxgrid.messages.partitions"


def device_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Landed device bodies: message_id, data, ingestion_time.

    Parsing the bodies dominates the message jobs.  A table of few, large row
    groups gives a cluster fewer tasks than it has cores; set
    ``luxgrid.messages.partitions`` to deal such a table out first.
    """
    messages = read(spark, folder, "device_messages").select("message_id", "data", "ingestion_time")
    partitions = spark.conf.get(MESSAGE_PARTITIONS, None)
    return messages.repartition(int(partitions)) if partitions else messages


def dealt_out(messages: DataFrame) -> DataFrame:
    """The same messages in even shares for all cores.

    Landings of a few hours lie in few files, so their scan, and the parsing with it, would keep a few cores busy only.
    """
    return messages.repartition(3 * messages.sparkSession.sparkContext.defaultParallelism)


def last_landing(messages: DataFrame) -> dt.datetime | None:
    """The greatest landing time; null without any."""
    micros = messages.agg(F.unix_micros(F.max("ingestion_time"))).first()[0]
    return None if micros is None else T.from_micros(micros)


def sensors(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "sensors")


def sites(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "sites")


def weather_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "weather_responses")
