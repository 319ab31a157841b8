"""Site-day view jobs: light-level charts, heat maps and fleet analytics by local day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.operators import analytics as an
from luxgrid.operators import reports as rep
from luxgrid.operators import series as ser
from luxgrid.operators import spatial as sp
from luxgrid.operators import views as vw
from luxgrid.operators import weather as wx
from luxgrid.plans import defaults as D
from luxgrid.plans.series import series_from_messages
from luxgrid.plans.state import latest_telemetry
from luxgrid.operators import state as st
from luxgrid.session import ensure_utc, scratch_path, unsorted_writes
from luxgrid.sources import tables

SITE_DAY = ["sensor_set_id", "local_day"]


class SiteDays:
    """The inputs of the day views over one folder of tables, built lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        ensure_utc(spark)
        self.spark = spark
        self.messages = tables.device_messages(spark, folder)
        self.sensors = tables.sensors(spark, folder)
        self.sites = tables.sites(spark, folder)
        self.responses = tables.weather_responses(spark, folder)
        self.served: DataFrame | None = None

    def serve(self, path: str) -> SiteDays:
        """Write the served series to ``path`` by UTC day, in order of time and site; all views then read it from there."""
        series = series_from_messages(self.messages, D.NOW).withColumn("utc_day", F.to_date("observation_minute"))
        series = series.repartitionByRange("observation_minute", "sensor_set_id").sortWithinPartitions("utc_day", "sensor_set_id")
        series.write.partitionBy("utc_day").parquet(path)
        self.served = self.spark.read.schema(series.schema).parquet(path)
        return self

    def series(self, site: str | None = None, day: dt.date | None = None) -> DataFrame:
        """Served points by local day, of one site or day if given; of a written series only the days around it are read."""
        series = series_from_messages(self.messages, D.NOW) if self.served is None else self.served
        if self.served is not None and day is not None:
            near = [F.lit(day + dt.timedelta(days=n)) for n in (-1, 1)]
            series = series.where(F.col("utc_day").between(*near))
        return ser.local_day_series(series, self.sites, site, day)

    def hourly_days(self) -> DataFrame:
        return wx.hourly_weather_for_day(wx.merge_hourly_weather(self.responses, self.sites), self.sites)

    def daily(self) -> DataFrame:
        return wx.merge_daily_weather(self.responses, self.sites)

    def pivot(self, series: DataFrame | None = None) -> DataFrame:
        return vw.pivot_series(self.series() if series is None else series, self.sensors)


# --- jobs -----------------------------------------------------------------

def levels_view(days: SiteDays, site: str | None = None, day=None) -> DataFrame:
    """Timeline with as-of radiation, both ceilings and the day start, for every site-day."""
    pivot = days.pivot(days.series(site, day))
    hourly = wx.hourly_weather_for_day(wx.merge_hourly_weather(days.responses, days.sites), days.sites, site, day)
    timeline = vw.combined_timeline(pivot, hourly)
    ceil_l = vw.intensity_ceiling(pivot).withColumnRenamed("ceiling", "intensity_ceiling")
    ceil_r = wx.radiation_ceiling(hourly).withColumnRenamed("ceiling", "radiation_ceiling")
    starts = vw.day_starts(pivot.select(*SITE_DAY).distinct(), days.sites)
    return (
        timeline.join(ceil_l, SITE_DAY, "left")
        .join(ceil_r, SITE_DAY, "left")
        .join(starts, SITE_DAY, "left")
        .select(
            *SITE_DAY, "time", "sensor_ids", "values", "direct_radiation", "shortwave_radiation", "intensity_ceiling",
            F.coalesce(F.col("radiation_ceiling"), F.lit(1000.0)).alias("radiation_ceiling"), "day_start",
        )
    )


def heatmap_view(days: SiteDays, site: str | None = None, day=None) -> DataFrame:
    """Interpolated, coloured grids of every frame with frame index and daylight flag."""
    series = days.series(site, day)
    frames = vw.frame_index(series)
    light = vw.daylight_frames(frames, days.daily())
    flag = F.coalesce(
        (F.col("frame_index") >= F.col("sunrise_index")) & (F.col("frame_index") <= F.col("sunset_index")), F.lit(False)
    )
    framed = _interpolated(series, _with_peaks(series, frames).join(light, SITE_DAY, "left").withColumn("in_daylight", flag), days.sensors)
    return sp.color_cells(sp.expand_cells(framed)).select(
        *SITE_DAY, "frame_index", "observation_minute", "x", "y", "value", "r", "g", "b", "in_daylight"
    )


def _with_peaks(series: DataFrame, frames: DataFrame) -> DataFrame:
    return frames.join(vw.day_peak(series), SITE_DAY, "left")


def _interpolated(series: DataFrame, frames: DataFrame, sensors: DataFrame) -> DataFrame:
    """Interpolated frames with their other columns, still one row per frame."""
    return sp.interpolated_frames(sp.heatmap_points(frames, sensors, series), about=frames)


def write_by_day(df: DataFrame, path: str) -> DataFrame:
    with unsorted_writes(df.sparkSession):
        df.write.mode("overwrite").partitionBy("local_day").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# --- runs over a folder of tables ----------------------------------------

def list_sites(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return vw.list_sites(tables.sites(spark, folder))


def sensors_in_site(spark: SparkSession, folder: str) -> DataFrame:
    return vw.sensors_in_site(tables.sensors(spark, folder))


def pivot_series(spark: SparkSession, folder: str) -> DataFrame:
    return SiteDays(spark, folder).pivot()


def asof_weather(spark: SparkSession, folder: str) -> DataFrame:
    d = SiteDays(spark, folder)
    return vw.asof_weather(d.pivot(), d.hourly_days())


def combined_timeline(spark: SparkSession, folder: str) -> DataFrame:
    d = SiteDays(spark, folder)
    return vw.combined_timeline(d.pivot(), d.hourly_days())


def day_axis(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return vw.day_axis(tables.sites(spark, folder), D.DAY)


def intensity_ceiling(spark: SparkSession, folder: str) -> DataFrame:
    return vw.intensity_ceiling(SiteDays(spark, folder).pivot())


def site_day_levels(spark: SparkSession, folder: str) -> DataFrame:
    days = SiteDays(spark, folder).serve(scratch_path(spark, "served-series"))
    return write_by_day(levels_view(days), scratch_path(spark, "levels"))


def frame_index(spark: SparkSession, folder: str) -> DataFrame:
    return vw.frame_index(SiteDays(spark, folder).series())


def frame_maps(spark: SparkSession, folder: str) -> DataFrame:
    return vw.frame_maps(SiteDays(spark, folder).series())


def day_peak(spark: SparkSession, folder: str) -> DataFrame:
    return vw.day_peak(SiteDays(spark, folder).series())


def daylight_frames(spark: SparkSession, folder: str) -> DataFrame:
    d = SiteDays(spark, folder)
    return vw.daylight_frames(vw.frame_index(d.series()), d.daily())


def heatmap_points(spark: SparkSession, folder: str) -> DataFrame:
    d = SiteDays(spark, folder)
    s = d.series()
    return sp.heatmap_points(vw.frame_index(s), d.sensors, s)


def idw_grid(spark: SparkSession, folder: str) -> DataFrame:
    d = SiteDays(spark, folder)
    s = d.series()
    return sp.idw_grid(sp.heatmap_points(vw.frame_index(s), d.sensors, s))


def color_grid(spark: SparkSession, folder: str) -> DataFrame:
    d = SiteDays(spark, folder).serve(scratch_path(spark, "served-series"))
    s = d.series()
    framed = _interpolated(s, _with_peaks(s, vw.frame_index(s)), d.sensors)
    return sp.color_cells(sp.expand_cells(framed)).select("sensor_set_id", "observation_minute", "x", "y", "r", "g", "b")


def site_day_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    days = SiteDays(spark, folder).serve(scratch_path(spark, "served-series"))
    return write_by_day(heatmap_view(days), scratch_path(spark, "heatmap"))


def details_report(spark: SparkSession, folder: str) -> DataFrame:
    d = SiteDays(spark, folder)
    details = st.sensor_details(d.sensors, st.latest_state(latest_telemetry(d.messages)))
    return rep.details_report(details, d.sites)


def series_completeness(spark: SparkSession, folder: str) -> DataFrame:
    d = SiteDays(spark, folder)
    return an.series_completeness(d.series(), d.sensors, d.sites)


def daily_light_integral(spark: SparkSession, folder: str) -> DataFrame:
    return an.daily_light_integral(SiteDays(spark, folder).series())


def _pairs(d: SiteDays) -> DataFrame:
    pivot = d.pivot()
    return an.light_weather_pairs(pivot, vw.asof_weather(pivot, d.hourly_days()))


def sensor_weather_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return an.sensor_weather_correlation(_pairs(SiteDays(spark, folder)))


def light_radiation_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return an.light_radiation_calibration(_pairs(SiteDays(spark, folder)))


def light_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected light in the hours after the last landing."""
    d = SiteDays(spark, folder)
    lines = an.light_radiation_calibration(_pairs(d))
    return an.light_forecast(lines, wx.merge_hourly_weather(d.responses, d.sites), tables.last_landing(d.messages))


def light_map_view(days: SiteDays, site: str | None = None, day=None) -> DataFrame:
    """How much light every cell of a site received over each local day."""
    series = days.series(site, day)
    frames = vw.frame_index(series)
    return sp.light_map(_interpolated(series, frames, days.sensors))


def site_light_map(spark: SparkSession, folder: str) -> DataFrame:
    days = SiteDays(spark, folder).serve(scratch_path(spark, "served-series"))
    return write_by_day(light_map_view(days), scratch_path(spark, "light-map"))


def heatmap_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    d = SiteDays(spark, folder)
    s = d.series()
    return sp.heatmap_accuracy(sp.heatmap_points(vw.frame_index(s), d.sensors, s))
