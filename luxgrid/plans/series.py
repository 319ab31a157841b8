"""Series jobs: per-minute merges, the 15-minute rollup, serving documents and export cursors."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid import schemas as S
from luxgrid.functions import times as T
from luxgrid.operators import ingest as ing
from luxgrid.operators import minutes as mins
from luxgrid.operators import series as ser
from luxgrid.operators import weather as wx
from luxgrid.plans import defaults as D
from luxgrid.session import ensure_utc, materialize, scratch_path
from luxgrid.sources import tables
from luxgrid.sources.storage import CarriedTable, KeyedTable, read_or_empty, run_id

SERIES_GROUPS = S._s(
    ("sensor_id", S.StringType()),
    ("observation_minute", S.TimestampType()),
    ("sensor_set_id", S.StringType()),
    ("smoothed_light_intensity", S.LongType()),
    ("max_last_updated", S.TimestampType()),
)
LAST_MINUTES = S._s(("sensor_id", S.StringType()), ("observation_minute", S.TimestampType()))


def minutes_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, S.MINUTES, mins.MINUTE_KEYS, F.to_date("observation_minute"))


def series_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, S.SERIES, ["doc_id"], F.to_date("observation_minute"))


# --- jobs -----------------------------------------------------------------

def build_series(spark: SparkSession, messages: DataFrame, out: str, now) -> DataFrame:
    """Raw bodies to served 15-minute documents in one batch.

    One parse of the bodies writes readings, rejected elements and
    quarantined bodies together (split by ``kind``), then the minutes and the
    series table (by doc_id) are built from the written readings.
    """
    ensure_utc(spark)
    sorted_path = os.path.join(out, "elements")
    ing.sorted_elements(messages).write.mode("overwrite").partitionBy("kind").parquet(sorted_path)
    pieces = spark.read.parquet(sorted_path)
    readings = pieces.where(F.col("kind") == "reading").select(*S.READINGS.fieldNames())
    minutes = mins.first_per_minute(readings).withColumn("last_updated", T.lit_ts(now))
    minutes.write.mode("overwrite").parquet(os.path.join(out, "minutes"))
    m = spark.read.schema(S.MINUTES).parquet(os.path.join(out, "minutes"))
    ser.series_documents(ser.rollup_15min(m)).write.mode("overwrite").parquet(os.path.join(out, "series"))
    return spark.read.schema(S.SERIES).parquet(os.path.join(out, "series"))


def series_from_messages(messages: DataFrame, now) -> DataFrame:
    """The served series of :func:`build_series` as one lazy plan (nothing written)."""
    minutes = mins.first_per_minute(ing.explode_readings(messages)).withColumn("last_updated", T.lit_ts(now))
    return ser.series_documents(ser.rollup_15min(minutes))


def readings_by_day(readings: DataFrame, path: str) -> DataFrame:
    """``readings`` written to ``path`` by the UTC day of measurement, which the column ``reading_day`` holds."""
    readings = readings.withColumn("reading_day", F.to_date("timestamp"))
    readings.write.partitionBy("reading_day").parquet(path)
    return readings.sparkSession.read.schema(readings.schema).parquet(path)


def _open_readings(readings: DataFrame, cursors: DataFrame, now, prev_run) -> DataFrame:
    """Readings landed by ``now`` that may lie after their sensor's cursor.

    Of what the run before has seen, that is only the minute of the cursor itself
    and what was dated after that run, so only those days are read again.
    """
    landed = readings.where(F.col("ingestion_time") <= T.lit_ts(now))
    if prev_run is None:
        return landed
    days = [r[0] for r in cursors.select(F.to_date("last_observation")).distinct().collect()]
    again = F.col("reading_day").isin(days) | (F.col("reading_day") >= F.lit(prev_run.astimezone(dt.timezone.utc).date()))
    seen = F.col("ingestion_time") <= T.lit_ts(prev_run)
    return landed.where(~seen).unionByName(landed.where(seen & again))


def merge_run(table: KeyedTable, readings: DataFrame, runs: list[dt.datetime], i: int) -> None:
    """The scheduled merge at ``runs[i]``: the first reading of every minute after its sensor's cursor, upserted.

    Each run leaves every sensor's greatest minute before it, one row per sensor.
    Only minutes dated later can move a cursor beyond that by the next run, so of
    the table just the days since then are read, however long a sensor is silent.
    """
    now, before = runs[i], runs[i - 1] if i else None
    rid = run_id(i, now)
    if table.done(rid):
        return
    last = CarriedTable(table.spark, os.path.join(table.path, "_last_minutes"), LAST_MINUTES)
    if before is None:
        found = table.read().select(*mins.MINUTE_KEYS)
    else:
        since = table.read_from(before.astimezone(dt.timezone.utc).date()).where(F.col("observation_minute") >= T.lit_ts(before))
        found = last.before(i).unionByName(since.select(*mins.MINUTE_KEYS))
    cursors = materialize(mins.sensor_cursors(found, now), "sensor-cursors")
    fresh = mins.first_per_minute(mins.readings_after_cursor(_open_readings(readings, cursors, now, before), cursors))

    def remember(new: DataFrame) -> None:
        known = cursors.withColumnRenamed("last_observation", "observation_minute").unionByName(new.select(*mins.MINUTE_KEYS))
        last.leave(mins.sensor_cursors(known, now).withColumnRenamed("last_observation", "observation_minute"), i)

    table.upsert(fresh.withColumn("last_updated", T.lit_ts(now)), rid, remember)


def merge_minutes_job(spark: SparkSession, readings: DataFrame, runs, path: str) -> DataFrame:
    """Scheduled per-minute merges, each after its sensors' cursors; ``readings`` come from :func:`readings_by_day`."""
    ensure_utc(spark)
    table = minutes_table(spark, path)
    runs = sorted(T.to_datetime(x) for x in runs)
    for i in range(len(runs)):
        merge_run(table, readings, runs, i)
    return table.read()


def recompute_minutes_job(spark: SparkSession, readings: DataFrame, runs, path: str) -> DataFrame:
    """Scheduled merges that rebuild, from all readings landed so far, every minute that newly landed readings touch.

    ``readings`` come from :func:`readings_by_day`; each run reads only the days that its new readings were taken on.
    """
    ensure_utc(spark)
    table = minutes_table(spark, path)
    runs = sorted(T.to_datetime(x) for x in runs)
    for i, r in enumerate(runs):
        rid, before = run_id(i, r), runs[i - 1] if i else None
        if table.done(rid):
            continue
        new = readings.where(F.col("ingestion_time") <= T.lit_ts(r))
        if before is not None:
            new = new.where(F.col("ingestion_time") > T.lit_ts(before))
        days = [d[0] for d in new.select("reading_day").distinct().collect()]
        table.upsert(mins.rebuilt_minutes(readings.where(F.col("reading_day").isin(days)), r, before), rid)
    return table.read()


def touched_groups(minutes: KeyedTable, cursors: DataFrame) -> DataFrame:
    """15-minute groups with a minute updated after the series export's cursor, averaged over all their minutes.

    The changed minutes are found first; then only the days they belong to are read in full.
    """
    since = cursors.where(F.col("export_name") == "sensor_readings").agg(F.unix_micros(F.max("cursor"))).first()[0]
    if since is None:
        return ser.rollup_15min(minutes.read())
    after = F.timestamp_micros(F.lit(since))
    changed = minutes.read().where(F.col("last_updated") > after)
    quarter = T.floor_seconds(F.col("observation_minute"), ser.BUCKET_SECONDS).alias("_quarter")
    touched = changed.select("sensor_id", quarter).distinct()
    whole = minutes.read_beside(changed).select("*", quarter).join(touched, ["sensor_id", "_quarter"], "left_semi")
    return ser.rollup_15min(whole, since=after)


def paging_table(groups: DataFrame, path: str) -> DataFrame:
    """15-minute groups written in export order, so that reading a page skips the row groups before its cursor."""
    ordered = groups.repartitionByRange(*ser.page_order()).sortWithinPartitions(*ser.page_order())
    ordered.select(*SERIES_GROUPS.fieldNames()).write.parquet(path)
    return groups.sparkSession.read.schema(SERIES_GROUPS).parquet(path)


def export_series_job(spark: SparkSession, messages: DataFrame, runs, path: str) -> DataFrame:
    """Each run: unnest new messages, merge minutes, then re-average every touched 15-minute group in full
    and upsert it by doc_id; the cursor is stored after the documents.  An empty run writes nothing."""
    from luxgrid.plans.ingest import unnest_runs

    ensure_utc(spark)
    minutes = minutes_table(spark, os.path.join(path, "minutes"))
    serving = series_table(spark, os.path.join(path, "series"))
    cursors_path = os.path.join(path, "export_cursors")
    runs = sorted(T.to_datetime(x) for x in runs)
    for i, r in enumerate(runs):
        rid = run_id(i, r)
        if serving.done(rid):
            continue
        readings = unnest_runs(spark, messages, runs[: i + 1], os.path.join(path, "unnest"))
        merge_run(minutes, readings, runs, i)
        cursors = read_or_empty(spark, cursors_path, S.EXPORT_CURSORS)
        touched = materialize(touched_groups(minutes, cursors), "export-page")
        if touched.isEmpty():
            serving._mark(rid)
            continue
        docs = ser.series_documents(touched, by_update=True)
        serving.upsert(docs, rid)
        order = [F.col("max_last_updated"), F.col("doc_id")]
        new_cursors = ser.advance_cursor(
            cursors, "sensor_readings", ser.with_series_doc_id(touched), F.col("max_last_updated"), F.col("doc_id"), order, r
        )
        materialize(new_cursors, "cursors").write.mode("overwrite").parquet(cursors_path)
    return serving.read()


# --- runs over a folder of tables ----------------------------------------

def _readings(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return ing.explode_readings(tables.device_messages(spark, folder))


def _minutes_now(spark: SparkSession, folder: str) -> DataFrame:
    return mins.first_per_minute(_readings(spark, folder)).withColumn("last_updated", T.lit_ts(D.NOW))


def first_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return mins.first_per_minute(_readings(spark, folder))


def sensor_cursors(spark: SparkSession, folder: str) -> DataFrame:
    return mins.sensor_cursors(mins.first_per_minute(_readings(spark, folder)), D.NOW)


def readings_after_cursor(spark: SparkSession, folder: str) -> DataFrame:
    readings = _readings(spark, folder)
    early = readings.where(F.col("ingestion_time") <= T.lit_ts(D.CUTOFF))
    return mins.readings_after_cursor(readings, mins.sensor_cursors(mins.first_per_minute(early), D.CUTOFF))


def merge_minutes(spark: SparkSession, folder: str) -> DataFrame:
    readings = readings_by_day(_readings(spark, folder), scratch_path(spark, "readings"))
    return merge_minutes_job(spark, readings, D.RUN_TIMES, scratch_path(spark, "minutes"))


def recompute_late_minutes(spark: SparkSession, folder: str) -> DataFrame:
    readings = readings_by_day(_readings(spark, folder), scratch_path(spark, "readings"))
    return recompute_minutes_job(spark, readings, D.RUN_TIMES, scratch_path(spark, "late-minutes"))


def rollup_15min(spark: SparkSession, folder: str) -> DataFrame:
    return ser.rollup_15min(_minutes_now(spark, folder))


def build_series_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return build_series(spark, tables.device_messages(spark, folder), scratch_path(spark, "series"), D.NOW)


def local_day_series(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    series = series_from_messages(tables.device_messages(spark, folder), D.NOW)
    return ser.local_day_series(series, tables.sites(spark, folder))


def series_page(spark: SparkSession, folder: str) -> DataFrame:
    return ser.series_page(ser.rollup_15min(_minutes_now(spark, folder)), None, D.SERIES_PAGE_SIZE)


def series_export_paging(spark: SparkSession, folder: str) -> DataFrame:
    return ser.series_export_pages(ser.rollup_15min(_minutes_now(spark, folder)), D.SERIES_PAGE_SIZE)


def export_series_documents(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return export_series_job(spark, tables.device_messages(spark, folder), D.RUN_TIMES, scratch_path(spark, "export"))


def publish_documents(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    msgs = tables.device_messages(spark, folder)
    cut = T.lit_ts(D.CUTOFF)
    target = series_from_messages(msgs.where(F.col("ingestion_time") <= cut), D.NOW)
    page = series_from_messages(msgs.where(F.col("ingestion_time") > cut), D.NOW)
    return ser.publish_documents(target, page)


def document_ids(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    groups = ser.rollup_15min(_minutes_now(spark, folder))
    responses = tables.weather_responses(spark, folder)
    sites = tables.sites(spark, folder)
    return ser.document_id_counts(groups, wx.merge_daily_weather(responses, sites), wx.merge_hourly_weather(responses, sites))


def advance_cursor(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    cursors = spark.createDataFrame([], S.EXPORT_CURSORS)
    page = ser.series_page(ser.rollup_15min(_minutes_now(spark, folder)), None, D.SERIES_PAGE_SIZE)
    out = ser.advance_cursor(cursors, "sensor_readings", page, F.col("max_last_updated"), F.col("doc_id"), ser.page_order(), D.NOW)
    responses = tables.weather_responses(spark, folder)
    sites = tables.sites(spark, folder)
    complete = F.col("sensor_set_id").isNotNull() & F.col("date").isNotNull()
    daily = wx.daily_weather_page(wx.merge_daily_weather(responses, sites), None, D.DAILY_PAGE_SIZE, drop_incomplete=False)
    out = ser.advance_cursor(out, "daily_weather", daily, F.col("date"), F.col("doc_id"), [F.col("date"), F.col("sensor_set_id")], D.NOW, complete)
    hourly = wx.hourly_weather_page(wx.merge_hourly_weather(responses, sites), None, D.HOURLY_PAGE_SIZE, drop_incomplete=False)
    complete = F.col("sensor_set_id").isNotNull() & F.col("time").isNotNull()
    return ser.advance_cursor(out, "hourly_weather", hourly, F.col("time"), F.col("doc_id"), [F.col("time"), F.col("sensor_set_id")], D.NOW, complete)
