"""What the readings of each sensor cover: missing minutes, outages that were filled in later, and sites over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from luxgrid.functions import times as T
from luxgrid.operators.ingest import arrival_order

#: Readings of a clock that was never set are older.
CLOCK_SET = "2020-01-01T00:00:00Z"


def sound_readings(readings: DataFrame) -> DataFrame:
    """Readings with a sensor id and a time between :data:`CLOCK_SET` and their landing."""
    return readings.where((F.col("sensor_id") != "") & (F.col("timestamp") >= T.lit_ts(CLOCK_SET)) & (F.col("timestamp") <= F.col("ingestion_time")))


def minute_gaps(readings: DataFrame, sensors: DataFrame, sites: DataFrame) -> DataFrame:
    """Missing minutes and their longest run per sensor and local day, from its first reading to its last.

    The days are those of the site where the device is registered, else UTC.  A
    gap across midnight is split; a day without any reading has a row too.
    """
    minute = F.expr("INTERVAL 1 MINUTE")
    zones = sensors.join(sites, "sensor_set_id").select("sensor_id", T.zone_or_utc(F.col("timezone")).alias("_tz"))
    minutes = sound_readings(readings).select("sensor_id", T.minute_of(F.col("timestamp")).alias("_at")).distinct()
    following = F.lead("_at").over(Window.partitionBy("sensor_id").orderBy("_at"))
    steps = minutes.withColumn("_next", F.coalesce(following, F.col("_at") + minute)).join(zones, "sensor_id", "left")
    steps = steps.withColumn("_tz", F.coalesce("_tz", F.lit("UTC")))
    # the last missing minute ends the gap; without one the step stays on its own day
    until = F.greatest(F.col("_next") - minute, F.col("_at"))
    days = steps.withColumn("local_day", F.explode(F.sequence(T.local_date(F.col("_at"), F.col("_tz")), T.local_date(until, F.col("_tz")))))
    start = F.greatest(F.col("_at") + minute, T.local_midnight(F.col("local_day"), F.col("_tz")))
    end = F.least(F.col("_next"), T.local_midnight(F.date_add("local_day", 1), F.col("_tz")))
    gaps = days.withColumn("_start", start).withColumn("_n", F.greatest((T.seconds_between(end, start) / 60).cast("bigint"), F.lit(0)))
    longest = F.max_by(F.when(F.col("_n") > 0, F.col("_start")), F.struct(F.col("_n"), -F.unix_micros("_start")))
    return gaps.groupBy("sensor_id", "local_day").agg(
        F.sum("_n").alias("missing_minutes"), F.max("_n").alias("longest_gap"), longest.alias("gap_start")
    )


def outage_coverage(outages: DataFrame, readings: DataFrame, now) -> DataFrame:
    """Whole minutes of each outage, and how many of them hold a reading that was delivered later.

    Nearly full coverage points to the network, little coverage to the sensor.
    Minutes meet outages by sensor and day, so a sensor with many of both stays cheap.
    """
    measured = readings.where(F.col("timestamp") <= F.col("ingestion_time"))
    measured = measured.select(F.col("sensor_id").alias("_sensor"), T.minute_of(F.col("timestamp")).alias("_minute")).distinct()
    measured = measured.withColumn("_on", F.to_date("_minute"))
    first = T.minute_of(F.timestamp_micros(F.unix_micros("last_ping") + 59_999_999))
    end = T.minute_of(F.coalesce(F.col("recovered_at"), T.lit_ts(now)))
    spans = outages.select("sensor_set_id", "sensor_id", "last_ping", "recovered_at", first.alias("_first"), F.greatest(first, end).alias("_end"))
    spans = spans.withColumn("_day", F.explode(F.sequence(F.to_date("_first"), F.to_date("_end"))))
    within = (F.col("sensor_id") == F.col("_sensor")) & (F.col("_day") == F.col("_on")) & (F.col("_minute") >= F.col("_first")) & (F.col("_minute") < F.col("_end"))
    found = spans.join(measured, within, "left").groupBy("sensor_set_id", "sensor_id", "last_ping", "recovered_at", "_first", "_end")
    silent = (T.seconds_between(F.col("_end"), F.col("_first")) / 60).cast("bigint")
    return found.agg(F.count("_minute").alias("covered_minutes")).select(
        "sensor_set_id", "sensor_id", "last_ping", "recovered_at", silent.alias("silent_minutes"), "covered_minutes"
    )


def _stays(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Unbroken runs of one site within ``keys``, in time order."""
    in_order = Window.partitionBy(*keys).orderBy("valid_from")
    moved = F.coalesce((F.lag("sensor_set_id").over(in_order) != F.col("sensor_set_id")).cast("int"), F.lit(0))
    runs = rows.withColumn("_moved", moved).withColumn("_stay", F.sum("_moved").over(in_order))
    return runs.groupBy(*keys, "_stay", "sensor_set_id").agg(F.min("valid_from").alias("valid_from"), F.sum("readings").alias("readings")).drop("_stay")


def sensor_site_history(readings: DataFrame) -> DataFrame:
    """Where each sensor stood and from when to when, by the site that its readings name.

    Readings are joined to stays within each day first, so a busy sensor's
    window over its whole history holds few rows.
    """
    placed = sound_readings(readings).where(F.col("sensor_set_id") != "")
    once = placed.groupBy("sensor_id", F.col("timestamp").alias("valid_from")).agg(F.min_by("sensor_set_id", F.struct(*arrival_order())).alias("sensor_set_id"))
    once = once.withColumn("readings", F.lit(1).cast("bigint")).withColumn("_day", F.to_date("valid_from"))
    stays = _stays(_stays(once, ["sensor_id", "_day"]), ["sensor_id"])
    following = F.lead("valid_from").over(Window.partitionBy("sensor_id").orderBy("valid_from"))
    return stays.select("sensor_id", "sensor_set_id", "valid_from", following.alias("valid_to"), "readings")
