"""Site-day chart views: site list, pivoted series, as-of weather, axes, ceilings and frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from luxgrid.functions import times as T

SITE_DAY = ["sensor_set_id", "local_day"]


def list_sites(sites: DataFrame, selected: str | None = None) -> DataFrame:
    """Sites with display defaults; exactly one is selected (the match, else the smallest id)."""
    pick = sites.agg(F.coalesce(F.max(F.when(F.col("sensor_set_id") == F.lit(selected), F.col("sensor_set_id"))), F.min("sensor_set_id")).alias("_sel"))
    return sites.crossJoin(F.broadcast(pick)).select(
        "sensor_set_id",
        F.col("sensor_set_id").alias("name"),
        T.zone_or_utc(F.col("timezone")).alias("timezone"),
        "latitude",
        "longitude",
        (F.col("sensor_set_id") == F.col("_sel")).alias("is_selected"),
    )


def sensors_in_site(sensors: DataFrame, site: str | None = None) -> DataFrame:
    """Registered sensor ids per site, dropping empty ids and sensors without a site."""
    s = sensors.where(F.col("sensor_set_id").isNotNull() & (F.col("sensor_id") != ""))
    if site is not None:
        s = s.where(F.col("sensor_set_id") == site)
    return s.select("sensor_set_id", "sensor_id")


def registered_ids(sensors: DataFrame) -> DataFrame:
    """Ascending registered sensor ids per site (one small array per site)."""
    return sensors_in_site(sensors).groupBy("sensor_set_id").agg(F.sort_array(F.collect_list("sensor_id")).alias("sensor_ids"))


def frame_maps(local_series: DataFrame) -> DataFrame:
    """One sensor -> value map per (site, time); sensors without a reading have no entry."""
    return local_series.groupBy("sensor_set_id", "observation_minute").agg(
        F.first("local_day").alias("local_day"),
        F.map_from_entries(F.collect_list(F.struct("sensor_id", "smoothed_light_intensity"))).alias("readings"),
    ).select("sensor_set_id", "local_day", "observation_minute", "readings")


def pivot_series(local_series: DataFrame, sensors: DataFrame) -> DataFrame:
    """One row per site-day time, values aligned with the site's registered sensor ids.

    Every registered sensor has a place in its site's list.  A time's values are
    sorted by place and laid out with nulls between them, so the work is in
    proportion to the site's sensors.
    """
    order = Window.partitionBy("sensor_set_id").orderBy("sensor_id")
    places = sensors_in_site(sensors).withColumn("_place", F.row_number().over(order) - 1)
    placed = local_series.join(places, ["sensor_set_id", "sensor_id"], "left")
    found = F.when(F.col("_place").isNotNull(), F.struct("_place", F.col("smoothed_light_intensity").alias("value")))
    times = placed.groupBy("sensor_set_id", "observation_minute").agg(F.first("local_day").alias("local_day"), F.sort_array(F.collect_list(found)).alias("_found"))
    nulls = lambda n: F.array_repeat(F.lit(None).cast("bigint"), n)
    place_before = lambda i: F.coalesce(F.get("_found", i - 1)["_place"], F.lit(-1))
    laid_out = F.flatten(F.transform("_found", lambda v, i: F.concat(nulls(v["_place"] - place_before(i) - 1), F.array(v["value"]))))
    values = F.concat(laid_out, nulls(F.size("sensor_ids") - place_before(F.size("_found")) - 1))
    return times.join(registered_ids(sensors), "sensor_set_id").select("sensor_set_id", "local_day", "observation_minute", "sensor_ids", values.alias("values"))


def asof_weather(pivot: DataFrame, hourly_days: DataFrame) -> DataFrame:
    """Latest hourly row at or before each chart time within its site-day, no tolerance.

    Each weather row is copied to the quarter hours from its own time to that of
    the next row, a day's last one to the end of the day, and chart times find
    theirs by quarter hour.  The matched row's nulls stay null.
    """
    quarter = lambda t: T.floor_seconds(t, 900)
    until = F.lead("time").over(Window.partitionBy(*SITE_DAY).orderBy("time"))
    weather = hourly_days.select(*SITE_DAY, F.col("time").alias("weather_time"), until.alias("_until"), "direct_radiation", "shortwave_radiation")
    end = F.coalesce("_until", F.col("weather_time") + F.expr("INTERVAL 26 HOURS"))  # no local day is longer
    covered = F.sequence(quarter(F.col("weather_time")), quarter(end), F.expr("INTERVAL 15 MINUTES"))
    weather = weather.withColumn("_quarter", F.explode(covered))
    charts = pivot.select(*SITE_DAY, "observation_minute", quarter(F.col("observation_minute")).alias("_quarter"))
    same = [charts[c] == weather[c] for c in (*SITE_DAY, "_quarter")]
    at = charts["observation_minute"]
    in_time = (at >= weather["weather_time"]) & (weather["_until"].isNull() | (at < weather["_until"]))
    return charts.join(weather, [*same, in_time], "left").select(
        *[charts[c] for c in SITE_DAY], "observation_minute", "weather_time", "direct_radiation", "shortwave_radiation"
    )


def combined_timeline(pivot: DataFrame, hourly_days: DataFrame) -> DataFrame:
    """Chart rows with as-of radiation, plus the weather hours of those site-days that have no chart row."""
    asof = asof_weather(pivot, hourly_days)
    charts = pivot.join(asof, [*SITE_DAY, "observation_minute"]).select(
        *SITE_DAY, F.col("observation_minute").alias("time"), "sensor_ids", "values", "direct_radiation", "shortwave_radiation"
    )
    days = pivot.select(*SITE_DAY, "sensor_ids").dropDuplicates(SITE_DAY)
    times = pivot.select(*SITE_DAY, F.col("observation_minute").alias("time"))
    extra = (
        hourly_days.join(days, SITE_DAY)
        .join(times, [*SITE_DAY, "time"], "left_anti")
        .select(*SITE_DAY, "time", "sensor_ids", F.lit(None).cast("array<bigint>").alias("values"), "direct_radiation", "shortwave_radiation")
    )
    return charts.unionByName(extra)


def day_axis(sites: DataFrame, day) -> DataFrame:
    """Local day start and end (next midnight - 1 ms) and 24 ticks one elapsed hour apart."""
    d = F.lit(day).cast("date")
    tz = T.zone_or_utc(F.col("timezone"))
    start = T.local_midnight(d, tz)
    nxt = T.local_midnight(F.date_add(d, 1), tz)
    ticks = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.timestamp_micros(F.unix_micros(start) + h.cast("bigint") * 3_600_000_000))
    return sites.select(
        "sensor_set_id", start.alias("day_start"), F.timestamp_micros(F.unix_micros(nxt) - 1000).alias("day_end"), ticks.alias("ticks")
    )


def day_starts(site_days: DataFrame, sites: DataFrame) -> DataFrame:
    """Local midnight of each (site, local_day) as an instant."""
    z = sites.select("sensor_set_id", T.zone_or_utc(F.col("timezone")).alias("_z"))
    return site_days.join(z, "sensor_set_id").select(*SITE_DAY, T.local_midnight(F.col("local_day"), F.col("_z")).alias("day_start"))


def intensity_ceiling(pivot: DataFrame) -> DataFrame:
    """Greatest registered value per site-day rounded up to 1000; 10000 when not positive."""
    peak = F.max(F.array_max(F.transform("values", lambda v: F.coalesce(v, F.lit(0)))))
    g = pivot.groupBy(*SITE_DAY).agg(peak.alias("_p"))
    ceiling = F.when(F.col("_p") > 0, F.ceil(F.col("_p") / 1000) * 1000).otherwise(F.lit(10000)).cast("bigint")
    return g.select(*SITE_DAY, ceiling.alias("ceiling"))


def frame_index(local_series: DataFrame) -> DataFrame:
    """Distinct times of each site-day, ascending, with a 0-based index."""
    frames = local_series.select(*SITE_DAY, "observation_minute").distinct()
    w = Window.partitionBy(*SITE_DAY).orderBy("observation_minute")
    return frames.withColumn("frame_index", (F.row_number().over(w) - 1).cast("int"))


def day_peak(local_series: DataFrame) -> DataFrame:
    """Greatest value of every reading of the site-day; 10000 when none is positive."""
    g = local_series.groupBy(*SITE_DAY).agg(F.max("smoothed_light_intensity").alias("_p"))
    return g.select(*SITE_DAY, F.when(F.col("_p") > 0, F.col("_p")).otherwise(F.lit(10000)).cast("bigint").alias("peak"))


def daylight_frames(frames: DataFrame, daily: DataFrame) -> DataFrame:
    """Frames nearest to sunrise and sunset per site-day (earlier wins a tie; a sunset tie with the last frame goes to it)."""
    d = daily.select("sensor_set_id", F.col("date").alias("local_day"), "sunrise", "sunset")
    f = frames.join(d, SITE_DAY, "left")
    last = F.max("frame_index").over(Window.partitionBy(*SITE_DAY))
    f = f.withColumn("_last", last)
    t = F.unix_micros("observation_minute")
    rise_d = F.abs(t - F.unix_micros("sunrise"))
    set_d = F.abs(t - F.unix_micros("sunset"))
    frame = F.struct("frame_index", "observation_minute")
    g = f.groupBy(*SITE_DAY).agg(
        F.min_by(frame, F.when(rise_d.isNotNull(), F.struct(rise_d, F.col("frame_index")))).alias("_rise"),
        F.min_by(frame, F.when(set_d.isNotNull(), F.struct(set_d, (F.col("frame_index") != F.col("_last")), F.col("frame_index")))).alias("_set"),
        F.min_by(frame, F.col("frame_index")).alias("_first"),
        F.max_by(frame, F.col("frame_index")).alias("_lastf"),
    )
    rise = F.coalesce(F.col("_rise"), F.col("_first"))
    sset = F.coalesce(F.col("_set"), F.col("_lastf"))
    return g.select(
        *SITE_DAY,
        rise["frame_index"].alias("sunrise_index"),
        rise["observation_minute"].alias("sunrise_frame"),
        sset["frame_index"].alias("sunset_index"),
        sset["observation_minute"].alias("sunset_frame"),
    )
