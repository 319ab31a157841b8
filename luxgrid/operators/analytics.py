"""Fleet analytics on the served series: completeness, light dose, weather correlation, calibration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luxgrid.functions import times as T
from luxgrid.operators.views import sensors_in_site

SENSOR_DAY = ["sensor_set_id", "sensor_id", "local_day"]


def series_completeness(local_series: DataFrame, sensors: DataFrame, sites: DataFrame) -> DataFrame:
    """Share of the local day's 15-minute points each registered sensor delivered; a day of 24 hours has 96."""
    reg = sensors_in_site(sensors)
    s = local_series.join(reg, ["sensor_set_id", "sensor_id"], "left_semi")
    g = s.groupBy(*SENSOR_DAY).agg(F.count(F.lit(1)).alias("buckets"))
    z = sites.select("sensor_set_id", T.zone_or_utc(F.col("timezone")).alias("_z"))
    g = g.join(z, "sensor_set_id")
    start = T.local_midnight(F.col("local_day"), F.col("_z"))
    end = T.local_midnight(F.date_add(F.col("local_day"), 1), F.col("_z"))
    expected = F.round(T.seconds_between(end, start) / 900).cast("bigint")  # some clocks change by half an hour
    return g.select(*SENSOR_DAY, "buckets", expected.alias("expected"), (F.col("buckets") / expected).alias("completeness"))


def daily_light_integral(local_series: DataFrame) -> DataFrame:
    """Lux-hours per sensor and local day (each point stands for a quarter hour), with the peak and its time."""
    v = F.col("smoothed_light_intensity")
    return local_series.groupBy(*SENSOR_DAY).agg(
        F.count(F.lit(1)).alias("buckets"),
        F.sum(v.cast("double") * 0.25).alias("lux_hours"),
        F.max(v).alias("peak"),
        F.min_by("observation_minute", F.struct(-v, F.col("observation_minute"))).alias("peak_time"),
    )


def light_weather_pairs(pivot: DataFrame, asof: DataFrame) -> DataFrame:
    """(sensor value, as-of shortwave radiation) per registered sensor and chart time, both non-null."""
    rows = pivot.join(asof, ["sensor_set_id", "local_day", "observation_minute"])
    zipped = rows.select(
        "sensor_set_id", "local_day", "observation_minute", "shortwave_radiation", F.arrays_zip("sensor_ids", "values").alias("_z")
    ).select("*", F.explode("_z").alias("_p"))
    return zipped.select(
        "sensor_set_id",
        F.col("_p.sensor_ids").alias("sensor_id"),
        "local_day",
        "observation_minute",
        F.col("_p.values").cast("double").alias("value"),
        F.col("shortwave_radiation").alias("radiation"),
    ).where(F.col("value").isNotNull() & F.col("radiation").isNotNull())


def _correlation() -> Column:
    """Pearson's coefficient of value and radiation; null when either is constant."""
    spread = F.sqrt(F.var_pop("value")) * F.sqrt(F.var_pop("radiation"))
    return F.greatest(F.least(F.try_divide(F.covar_pop("value", "radiation"), spread), F.lit(1.0)), F.lit(-1.0))


def sensor_weather_correlation(pairs: DataFrame) -> DataFrame:
    """Pearson correlation of light against radiation per sensor and local day (null below 3 pairs or without variance)."""
    g = pairs.groupBy(*SENSOR_DAY).agg(
        F.count(F.lit(1)).alias("pairs"),
        _correlation().alias("_r"),
        F.var_pop("value").alias("_vy"),
        F.var_pop("radiation").alias("_vx"),
    )
    ok = (F.col("pairs") >= 3) & (F.col("_vy") > 0) & (F.col("_vx") > 0)
    return g.select(*SENSOR_DAY, "pairs", F.when(ok, F.col("_r")).alias("correlation"))


def light_radiation_calibration(pairs: DataFrame) -> DataFrame:
    """Least-squares line of light on radiation per sensor over daylight pairs (radiation > 0)."""
    d = pairs.where(F.col("radiation") > 0)
    g = d.groupBy("sensor_set_id", "sensor_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.try_divide(F.covar_pop("value", "radiation"), F.var_pop("radiation")).alias("slope"),
        F.avg("value").alias("_y"),
        F.avg("radiation").alias("_x"),
        _correlation().alias("_r"),
        F.var_pop("value").alias("_vy"),
        F.var_pop("radiation").alias("_vx"),
    )
    g = g.where((F.col("pairs") >= 2) & (F.col("_vx") > 0))
    r2 = F.when(F.col("_vy") > 0, F.col("_r") * F.col("_r"))
    return g.select("sensor_set_id", "sensor_id", "pairs", "slope", (F.col("_y") - F.col("slope") * F.col("_x")).alias("intercept"), r2.alias("r2"))


def light_forecast(lines: DataFrame, hourly: DataFrame, now) -> DataFrame:
    """Light to expect in each hour after ``now``: the sensor's calibration line at the forecast radiation.

    The lines are fitted to daylight, so an hour without radiation is dark.
    """
    coming = hourly.where(F.col("time") > T.lit_ts(now)).select("sensor_set_id", "time", F.col("shortwave_radiation").alias("radiation"))
    light = F.col("intercept") + F.col("slope") * F.col("radiation")
    return lines.join(coming, "sensor_set_id").select(
        "sensor_set_id", "sensor_id", "time", "radiation", F.when((F.col("radiation") > 0) & (light > 0), light).otherwise(0.0).alias("expected_light")
    )
