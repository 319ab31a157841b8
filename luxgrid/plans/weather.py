"""Weather jobs: nightly import and merge, export pages, day lookups and reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid import schemas as S
from luxgrid.functions import times as T
from luxgrid.operators import reports as rep
from luxgrid.operators import weather as wx
from luxgrid.plans import defaults as D
from luxgrid.session import ensure_utc, scratch_path
from luxgrid.sources import tables
from luxgrid.sources.storage import KeyedTable, read_or_empty, run_id


def import_weather_job(spark: SparkSession, responses: DataFrame, sites: DataFrame, path: str, run: str = "import") -> DataFrame:
    """Unzip, enrich and merge every response into the daily and hourly tables.

    Unknown sites and responses without a valid hour are written to an error
    table and do not stop the other sites.  The merge keeps each key's
    latest-requested row, so re-running over the same responses changes
    nothing.  Returns the daily table.
    """
    ensure_utc(spark)
    daily_rows = wx.enrich_weather(wx.unzip_daily_weather(responses), sites).select(*wx.DAILY_COLUMNS)
    hourly_rows = wx.enrich_weather(wx.unzip_hourly_weather(responses), sites).select(*wx.HOURLY_COLUMNS)
    errors = wx.unknown_site_rows(responses.select("sensor_set_id", "requested_at"), sites).withColumn("error", F.lit("unknown site"))
    errors = errors.unionByName(wx.empty_hourly_responses(responses))
    errors.write.mode("overwrite").parquet(os.path.join(path, "errors", run))
    daily = KeyedTable(spark, os.path.join(path, "daily"), daily_rows.schema, wx.DAILY_KEYS, F.col("date"))
    hourly = KeyedTable(spark, os.path.join(path, "hourly"), hourly_rows.schema, wx.HOURLY_KEYS, F.to_date("time"))
    daily.upsert(wx.merge_weather(None, daily_rows, wx.DAILY_KEYS, wx.DAILY_COLUMNS), run)
    hourly.upsert(wx.merge_weather(None, hourly_rows, wx.HOURLY_KEYS, wx.HOURLY_COLUMNS), run)
    return daily.read()


def export_weather_job(spark: SparkSession, responses: DataFrame, sites: DataFrame, runs, path: str) -> DataFrame:
    """Nightly: import the responses requested since the run before, then export daily and hourly rows after their own
    event-time cursors, upserting by doc_id; each cursor is stored after its documents."""
    ensure_utc(spark)
    runs = sorted(T.to_datetime(x) for x in runs)
    cursors_path = os.path.join(path, "export_cursors")
    daily_page = wx.daily_weather_page(spark.createDataFrame([], _daily_schema(spark)), None, None)
    serving_daily = KeyedTable(spark, os.path.join(path, "serving_daily"), daily_page.schema, ["doc_id"], F.to_date("date"))
    hourly_page = wx.hourly_weather_page(spark.createDataFrame([], _hourly_schema(spark)), None, None)
    serving_hourly = KeyedTable(spark, os.path.join(path, "serving_hourly"), hourly_page.schema, ["doc_id"], F.to_date("time"))
    for i, r in enumerate(runs):
        rid = run_id(i, r)
        fetched = responses.where(F.col("requested_at") <= T.lit_ts(r))
        if i:
            fetched = fetched.where(F.col("requested_at") > T.lit_ts(runs[i - 1]))
        import_weather_job(spark, fetched, sites, os.path.join(path, "tables"), rid)
        daily = read_or_empty(spark, os.path.join(path, "tables", "daily", "data"), _daily_schema(spark)).select(*wx.DAILY_COLUMNS)
        hourly = read_or_empty(spark, os.path.join(path, "tables", "hourly", "data"), _hourly_schema(spark)).select(*wx.HOURLY_COLUMNS)
        cursors = read_or_empty(spark, cursors_path, S.EXPORT_CURSORS)
        rows = cursors.select("export_name", F.unix_micros("cursor").alias("at")).collect()  # at most two
        cur = {row["export_name"]: T.from_micros(row["at"]) for row in rows}
        dpage = wx.daily_weather_page(daily, cur["daily_weather"].date() if "daily_weather" in cur else None, None)
        hpage = wx.hourly_weather_page(hourly, cur.get("hourly_weather"), None)
        from luxgrid.operators import series as ser

        new_cursors = cursors
        if not dpage.isEmpty():
            serving_daily.upsert(dpage, rid)
            new_cursors = ser.advance_cursor(new_cursors, "daily_weather", dpage, F.col("date"), F.col("doc_id"), [F.col("date"), F.col("sensor_set_id")], r)
        if not hpage.isEmpty():
            serving_hourly.upsert(hpage, rid)
            new_cursors = ser.advance_cursor(new_cursors, "hourly_weather", hpage, F.col("time"), F.col("doc_id"), [F.col("time"), F.col("sensor_set_id")], r)
        if new_cursors is not cursors:
            staged = os.path.join(path, "_cursor_staging", rid)
            new_cursors.write.mode("overwrite").parquet(staged)
            spark.read.parquet(staged).write.mode("overwrite").parquet(cursors_path)
    return serving_daily.read()


def _daily_schema(spark: SparkSession):
    return S._s(
        ("date", S.DateType()), ("sensor_set_id", S.StringType()), ("sunrise", S.TimestampType()), ("sunset", S.TimestampType()),
        *[(m, S.DoubleType()) for m in S.DAILY_MEASURES],
        ("timezone", S.StringType()), ("latitude", S.DoubleType()), ("longitude", S.DoubleType()),
        ("data_source", S.StringType()), ("last_updated", S.TimestampType()),
    ).add("_part", "date", True)


def _hourly_schema(spark: SparkSession):
    return S._s(
        ("time", S.TimestampType()), ("sensor_set_id", S.StringType()),
        *[(m, S.DoubleType()) for m in S.HOURLY_MEASURES],
        ("timezone", S.StringType()), ("latitude", S.DoubleType()), ("longitude", S.DoubleType()),
        ("data_source", S.StringType()), ("last_updated", S.TimestampType()),
    ).add("_part", "date", True)


# --- runs over a folder of tables ----------------------------------------

def _inputs(spark: SparkSession, folder: str):
    ensure_utc(spark)
    return tables.weather_responses(spark, folder), tables.sites(spark, folder)


def daily_table(spark: SparkSession, folder: str) -> DataFrame:
    r, s = _inputs(spark, folder)
    return wx.merge_daily_weather(r, s)


def hourly_table(spark: SparkSession, folder: str) -> DataFrame:
    r, s = _inputs(spark, folder)
    return wx.merge_hourly_weather(r, s)


def weather_requests(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return wx.weather_requests(tables.sites(spark, folder), D.NOW)


def unzip_daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    r, _ = _inputs(spark, folder)
    return wx.unzip_daily_weather(r)


def unzip_hourly_weather(spark: SparkSession, folder: str) -> DataFrame:
    r, _ = _inputs(spark, folder)
    return wx.unzip_hourly_weather(r)


def enrich_weather_job(spark: SparkSession, rows: DataFrame, sites: DataFrame, now, errors_path: str) -> DataFrame:
    """Weather rows with their site's data; rows of unknown sites are written to ``errors_path``, one per site and request."""
    unknown = wx.unknown_site_rows(rows, sites).groupBy("sensor_set_id", "requested_at").agg(F.count(F.lit(1)).alias("rows"))
    unknown.withColumn("error", F.lit("unknown site")).write.mode("overwrite").parquet(errors_path)
    return wx.enrich_weather(rows, sites, now)


def enrich_weather(spark: SparkSession, folder: str) -> DataFrame:
    r, s = _inputs(spark, folder)
    out = enrich_weather_job(spark, wx.unzip_hourly_weather(r), s, D.NOW, scratch_path(spark, "weather-errors"))
    return out.select(
        "sensor_set_id", "requested_at", "time", "temperature_2m", "shortwave_radiation", "direct_radiation",
        "timezone", "latitude", "longitude", "data_source", "last_updated",
    )


def merge_daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    return daily_table(spark, folder)


def merge_hourly_weather(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_table(spark, folder)


def import_weather(spark: SparkSession, folder: str) -> DataFrame:
    r, s = _inputs(spark, folder)
    path = scratch_path(spark, "weather")
    import_weather_job(spark, r, s, path, "first")
    return import_weather_job(spark, r, s, path, "again").select(*wx.DAILY_COLUMNS)


def daily_weather_page(spark: SparkSession, folder: str) -> DataFrame:
    return wx.daily_weather_page(daily_table(spark, folder), None, D.DAILY_PAGE_SIZE)


def hourly_weather_page(spark: SparkSession, folder: str) -> DataFrame:
    return wx.hourly_weather_page(hourly_table(spark, folder), None, D.HOURLY_PAGE_SIZE)


def export_weather_documents(spark: SparkSession, folder: str) -> DataFrame:
    r, s = _inputs(spark, folder)
    return export_weather_job(spark, r, s, D.RUN_TIMES, scratch_path(spark, "weather-export"))


def daily_weather_report(spark: SparkSession, folder: str) -> DataFrame:
    r, s = _inputs(spark, folder)
    return rep.daily_weather_report(wx.merge_daily_weather(r, s), s)


def hourly_weather_report(spark: SparkSession, folder: str) -> DataFrame:
    r, s = _inputs(spark, folder)
    return rep.hourly_weather_report(wx.merge_hourly_weather(r, s), s)


def hourly_weather_for_day(spark: SparkSession, folder: str) -> DataFrame:
    r, s = _inputs(spark, folder)
    return wx.hourly_weather_for_day(wx.merge_hourly_weather(r, s), s)


def daily_weather_for_day(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup for the first site (by id) on the default day."""
    r, s = _inputs(spark, folder)
    first = s.agg(F.min("sensor_set_id").alias("m")).first()["m"]
    return wx.daily_weather_for_day(wx.merge_daily_weather(r, s), first, D.DAY)


def first_weather_hour(spark: SparkSession, folder: str) -> DataFrame:
    return wx.first_weather_hour(hourly_weather_for_day(spark, folder))


def radiation_ceiling(spark: SparkSession, folder: str) -> DataFrame:
    return wx.radiation_ceiling(hourly_weather_for_day(spark, folder))


def weather_revisions(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return wx.weather_revisions(tables.weather_responses(spark, folder), tables.sites(spark, folder))
