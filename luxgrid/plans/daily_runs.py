"""Incremental jobs that take each day's newly landed messages once and keep their tables between runs."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid import schemas as S
from luxgrid.functions import jsonv as J
from luxgrid.functions import times as T
from luxgrid.operators import ingest as ing
from luxgrid.operators import minutes as mins
from luxgrid.operators import series as ser
from luxgrid.operators import state as st
from luxgrid.operators import weather as wx
from luxgrid.operators.tables import first_by
from luxgrid.plans.series import series_table
from luxgrid.plans.state import history_table, latest_table
from luxgrid.session import ensure_utc, materialize, scratch_path
from luxgrid.sources import tables
from luxgrid.sources.storage import AppendTable, KeyedTable

SITE_DAY = ["sensor_set_id", "local_day"]
ELEMENTS = S.extend(S.READINGS, ("reason", S.StringType()), ("kind", S.StringType()))
FIRST_READINGS = S.extend(S.READINGS, ("observation_minute", S.TimestampType()))
SITE_DAYS = S._s(
    ("sensor_set_id", S.StringType()), ("local_day", S.DATE), ("points", S.LongType()), ("sensors", S.LongType()), ("lux_hours", S.DoubleType()), ("changed_on", S.DATE)
)
RUN_LOG = S._s(("run_date", S.DATE), *[(n, S.LongType()) for n in ("messages", "undecodable", "ok", "skipped", "errors", "inserted", "rewritten", "sensors")])


def landed_by_day(messages: DataFrame, time: str = "ingestion_time") -> Iterator[tuple[str, dt.date | None, DataFrame]]:
    """Run id, UTC date and rows of every day on which something landed, rows without a landing time first."""
    days = [r[0] for r in messages.select(F.to_date(time)).distinct().collect()]
    for day in sorted(days, key=lambda d: (d is not None, d)):
        if day is None:
            yield "day-none", None, messages.where(F.col(time).isNull())
        else:
            start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
            landed = F.col(time)
            yield f"day-of-{day}", day, messages.where((landed >= T.lit_ts(start)) & (landed < T.lit_ts(start + dt.timedelta(days=1))))


def refresh_site_days_job(spark: SparkSession, messages: DataFrame, sites: DataFrame, path: str) -> DataFrame:
    """Each run adds a day's landings and refreshes only the site-days whose served points changed.

    Kept under ``path``: all elements of the bodies (readings, rejected elements
    and quarantined bodies), the first reading of every minute, the served
    series, its changes by run, and the site-days.  A minute's first reading is
    the first of those kept and the new ones, so late readings mend it without a
    second look at older ones.  A run appends the site-days that it changed, and the
    newest of each counts, so all others stay unwritten.  The changes are recorded before the series is
    updated, so a run that stopped anywhere can be repeated.  Returns the site-days.
    """
    ensure_utc(spark)
    elements = AppendTable(spark, os.path.join(path, "elements"), ELEMENTS, ["kind"])
    minutes = KeyedTable(spark, os.path.join(path, "minutes"), FIRST_READINGS, mins.MINUTE_KEYS, F.to_date("observation_minute"))
    series = series_table(spark, os.path.join(path, "series"))
    changes = AppendTable(spark, os.path.join(path, "changes"), S.SERIES)
    site_days = AppendTable(spark, os.path.join(path, "site_days"), SITE_DAYS)
    for run, day, landed in landed_by_day(messages):
        if site_days.done(run):
            continue
        elements.append(ing.sorted_elements(tables.dealt_out(landed)), run)
        new = elements.of_run(run).where("kind = 'reading'").withColumn("observation_minute", T.minute_of(F.col("timestamp")))
        new = new.select(*FIRST_READINGS.fieldNames())
        in_order = [F.col("timestamp"), *ing.arrival_order()]
        new = materialize(first_by(new, mins.MINUTE_KEYS, in_order), "first-readings")
        known = minutes.read_beside(new).join(new.select(*mins.MINUTE_KEYS), mins.MINUTE_KEYS, "left_semi")
        minutes.upsert(first_by(known.unionByName(new), mins.MINUTE_KEYS, in_order), run)
        if not changes.done(run):
            changes.append(_series_changes(minutes, series, new), run)
        changed = changes.of_run(run)
        series.upsert(_served(minutes, changed), run)
        site_days.append(_site_days(series, changed, sites).withColumn("changed_on", F.lit(day).cast("date")), run)
    return site_days.newest(SITE_DAY).where("points > 0")


def _served(minutes: KeyedTable, points: DataFrame) -> DataFrame:
    """The served documents of the quarter hours that ``points`` (sensor_id, observation_minute) fall in."""
    quarter = T.floor_seconds(F.col("observation_minute"), ser.BUCKET_SECONDS).alias("_quarter")
    touched = points.select("sensor_id", quarter).distinct()
    whole = minutes.read_beside(points).select("*", quarter).join(touched, ["sensor_id", "_quarter"], "left_semi")
    whole = whole.withColumnRenamed("light_intensity", "smoothed_light_intensity").withColumn("last_updated", F.col("ingestion_time"))
    return ser.series_documents(ser.rollup_15min(whole))


def _series_changes(minutes: KeyedTable, series: KeyedTable, new: DataFrame) -> DataFrame:
    """Served rows that the new readings add or remove; a changed value is both."""
    after = materialize(_served(minutes, new), "served")
    before = series.read_beside(after).join(after.select("doc_id"), "doc_id", "left_semi").select(*after.columns)
    return after.subtract(before).unionByName(before.subtract(after))


def _site_days(series: KeyedTable, changed: DataFrame, sites: DataFrame) -> DataFrame:
    """Totals of the site-days that hold a changed row, from the served series; 0 points where none is left."""
    touched = materialize(ser.local_day_series(changed, sites).select(*SITE_DAY).distinct(), "touched-days")
    # a local day lies within a day of the UTC day of the same date
    around = touched.select(F.explode(F.sequence(F.date_sub("local_day", 1), F.date_add("local_day", 1))).alias("observation_minute"))
    rows = ser.local_day_series(series.read_beside(around), sites)
    totals = touched.join(rows, SITE_DAY, "left").groupBy(*SITE_DAY)
    return totals.agg(
        F.count("doc_id").alias("points"), F.count_distinct("sensor_id").alias("sensors"), F.sum(F.col("smoothed_light_intensity") * F.lit(0.25)).alias("lux_hours")
    )


def state_runs_job(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    """Each run upserts a day's landings into reading history and latest state; returns the log, one row per run.

    A run's log row is recorded before its tables change, so repeating a stopped
    run changes neither.  Bodies that are no JSON are kept by run.
    """
    ensure_utc(spark)
    history, latest = history_table(spark, path), latest_table(spark, path)
    log = AppendTable(spark, os.path.join(path, "log"), RUN_LOG)
    undecodable = AppendTable(spark, os.path.join(path, "undecodable"), S.RAW_MESSAGES)
    for run, day, landed in landed_by_day(messages):
        if latest.done(run):
            continue
        landed = materialize(tables.dealt_out(landed), "landed")
        undecodable.append(landed.where(J.parse(F.col("data")).isNull()), run)
        parsed = materialize(st.message_telemetry(landed), "telemetry")
        ok = parsed.where("outcome = 'ok'")
        new = materialize(st.upsert_history(ok), "history-rows")
        if not log.done(run):
            log.append(_log_row(landed, undecodable.of_run(run), parsed, new, history.read_beside(new), day), run)
        history.upsert(new, run)
        latest.upsert(st.merge_latest(latest.read(), st.latest_state(ok)), run)
    return log.read()


def _log_row(landed: DataFrame, undecodable: DataFrame, parsed: DataFrame, new: DataFrame, known: DataFrame, day: dt.date | None) -> DataFrame:
    keys = ["sensor_id", "timestamp"]
    paired = new.select(*keys).join(known.select(*keys, F.lit(True).alias("_known")), keys, "left")
    outcomes = [F.count_if(F.col("outcome") == o).alias(n) for o, n in (("ok", "ok"), ("skipped", "skipped"), ("error", "errors"))]
    row = landed.agg(F.count(F.lit(1)).alias("messages"), F.lit(day).cast("date").alias("run_date"))
    for counts in (
        undecodable.agg(F.count(F.lit(1)).alias("undecodable")),
        parsed.agg(*outcomes),
        paired.agg(F.count_if(F.col("_known").isNull()).alias("inserted"), F.count("_known").alias("rewritten"), F.count_distinct("sensor_id").alias("sensors")),
    ):
        row = row.crossJoin(counts)  # one row each
    return row


def refresh_weather_job(spark: SparkSession, responses: DataFrame, sites: DataFrame, path: str) -> DataFrame:
    """Each run merges a day's newly fetched responses and serves the days and hours in them, revised ones included.

    Kept under ``path``: the daily and hourly weather tables, what is served of
    each by doc_id, and the responses of unknown sites or without a valid hour.
    changed_on tells when a served document last changed in more than the time
    of its fetch.  Repeating a stopped run changes nothing.  Returns the served days.
    """
    ensure_utc(spark)
    errors = AppendTable(spark, os.path.join(path, "errors"), S._s(("sensor_set_id", S.StringType()), ("requested_at", S.TimestampType()), ("error", S.StringType())))
    kinds = (
        ("daily", wx.fetched_days, wx.daily_weather_page, wx.DAILY_KEYS, "date"),
        ("hourly", wx.merge_hourly_weather, wx.hourly_weather_page, wx.HOURLY_KEYS, "time"),
    )
    served = {}
    for run, day, fetched in landed_by_day(responses, "requested_at"):
        unknown = wx.unknown_site_rows(fetched.select("sensor_set_id", "requested_at"), sites).withColumn("error", F.lit("unknown site"))
        errors.append(unknown.unionByName(wx.empty_hourly_responses(fetched)).distinct(), run)
        for kind, latest, page, keys, time in kinds:
            new = latest(fetched, sites)
            table = KeyedTable(spark, os.path.join(path, kind), new.schema, keys, F.to_date(time))
            schema = S.extend(page(new, None, None).schema, ("changed_on", S.DATE))
            served[kind] = KeyedTable(spark, os.path.join(path, f"served_{kind}"), schema, ["doc_id"], F.to_date(time))
            if served[kind].done(run):
                continue
            new = materialize(new, "fetched-weather")
            table.upsert(new, run)
            documents = page(new, None, None)
            served[kind].upsert(wx.served_changes(documents, served[kind].read_beside(documents), day), run)
    return served["daily"].read()


# --- runs over a folder of tables ----------------------------------------

def refresh_site_days(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_site_days_job(spark, tables.device_messages(spark, folder), tables.sites(spark, folder), scratch_path(spark, "site-days"))


def incremental_state_runs(spark: SparkSession, folder: str) -> DataFrame:
    return state_runs_job(spark, tables.device_messages(spark, folder), scratch_path(spark, "state-runs"))


def refresh_weather(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_weather_job(spark, tables.weather_responses(spark, folder), tables.sites(spark, folder), scratch_path(spark, "weather-runs"))
