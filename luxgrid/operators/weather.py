"""Weather responses: request parameters, unzipping, enrichment, merges and export pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luxgrid.functions import times as T
from luxgrid.operators.series import daily_doc_id, hourly_doc_id
from luxgrid.operators.tables import first_by, last_by
from luxgrid.schemas import DAILY_MEASURES, HOURLY_MEASURES

DATA_SOURCE = "open-meteo"
DAILY_KEYS = ["date", "sensor_set_id"]
HOURLY_KEYS = ["time", "sensor_set_id"]
SITE_COLUMNS = ["timezone", "latitude", "longitude"]
DAILY_COLUMNS = ["date", "sensor_set_id", "sunrise", "sunset", *DAILY_MEASURES, *SITE_COLUMNS, "data_source", "last_updated"]
HOURLY_COLUMNS = ["time", "sensor_set_id", *HOURLY_MEASURES, *SITE_COLUMNS, "data_source", "last_updated"]


def weather_requests(sites: DataFrame, now, start=None, end=None) -> DataFrame:
    """Coordinates and date range per requestable site; a missing bound makes both yesterday..today."""
    if start is not None and end is not None:
        s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    else:
        today = F.to_date(T.lit_ts(now))
        s, e = F.date_sub(today, 1), today
    return sites.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "sensor_set_id", "latitude", "longitude", s.alias("start_date"), e.alias("end_date")
    )


def _measure(block: str, name: str, fill: float | None) -> Column:
    v = F.get(F.col(f"{block}.{name}"), F.col("_i"))
    return (F.coalesce(v, F.lit(fill)) if fill is not None else v).cast("double").alias(name)


def unzip_daily_weather(responses: DataFrame, fill: float | None = 0.0) -> DataFrame:
    """One row per response and position of ``daily.time``; nulls and short lists give ``fill``."""
    return _daily_positions(responses, fill).drop("_i")


def _daily_positions(responses: DataFrame, fill: float | None) -> DataFrame:
    x = responses.select("sensor_set_id", "requested_at", "daily", F.posexplode("daily.time").alias("_i", "_t"))
    return x.select(
        "sensor_set_id",
        "requested_at",
        F.try_to_date(F.col("_t"), "yyyy-MM-dd").alias("date"),
        T.parse_minute_text(F.get(F.col("daily.sunrise"), F.col("_i"))).alias("sunrise"),
        T.parse_minute_text(F.get(F.col("daily.sunset"), F.col("_i"))).alias("sunset"),
        *[_measure("daily", m, fill) for m in DAILY_MEASURES],
        "_i",
    )


def unzip_hourly_weather(responses: DataFrame, fill: float | None = 0.0) -> DataFrame:
    """One row per response and valid hour of ``hourly.time``; others are skipped."""
    x = responses.select("sensor_set_id", "requested_at", "hourly", F.posexplode("hourly.time").alias("_i", "_t"))
    x = x.withColumn("time", T.parse_minute_text(F.col("_t"))).where(F.col("time").isNotNull())
    return x.select("sensor_set_id", "requested_at", "time", *[_measure("hourly", m, fill) for m in HOURLY_MEASURES])


def empty_hourly_responses(responses: DataFrame) -> DataFrame:
    """Responses without a single valid hour: reported as errors, they change nothing."""
    valid = F.filter(F.col("hourly.time"), lambda t: T.parse_minute_text(t).isNotNull())
    return responses.where(F.coalesce(F.size(valid), F.lit(0)) <= 0).select(
        "sensor_set_id", "requested_at", F.lit("no valid hour").alias("error")
    )


def enrich_weather(rows: DataFrame, sites: DataFrame, now=None) -> DataFrame:
    """Attach the site's zone and coordinates, the data source and the update time.

    Rows of unknown sites are dropped here and reported by :func:`unknown_site_rows`.
    ``now=None`` stamps each row with its response's ``requested_at``.
    """
    dims = sites.select("sensor_set_id", *SITE_COLUMNS)
    stamp = F.col("requested_at") if now is None else T.lit_ts(now)
    return rows.join(dims, "sensor_set_id", "inner").withColumn("data_source", F.lit(DATA_SOURCE)).withColumn("last_updated", stamp)


def unknown_site_rows(rows: DataFrame, sites: DataFrame) -> DataFrame:
    return rows.join(sites.select("sensor_set_id"), "sensor_set_id", "left_anti")


def merge_weather(target: DataFrame | None, enriched: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Upsert on ``keys``: the row of the latest-requested response wins.

    Order-independent and idempotent, so re-running over the same responses
    leaves the table unchanged.
    """
    new = enriched.select(*columns)
    both = new if target is None else target.select(*columns).unionByName(new)
    return last_by(both, keys, [F.col("last_updated")])


def fetched_days(responses: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily rows of known sites, one per date and site: the latest request's, and its last position for a date listed twice."""
    days = enrich_weather(_daily_positions(responses, 0.0).where(F.col("date").isNotNull()), sites)
    return last_by(days, DAILY_KEYS, [F.col("last_updated"), F.col("_i")]).select(*DAILY_COLUMNS)


def served_changes(page: DataFrame, served: DataFrame, run_date) -> DataFrame:
    """``page`` plus changed_on: ``run_date`` where a document is new or differs from the ``served`` one, which else keeps its own.

    The time of the last fetch does not count as a difference.
    """
    values = [c for c in page.columns if c not in ("doc_id", "last_updated")]
    old = served.select("doc_id", F.struct(*values).alias("_values"), F.col("changed_on").alias("_changed_on"), F.lit(True).alias("_served"))
    same = F.col("_served") & F.struct(*values).eqNullSafe(F.col("_values"))
    changed_on = F.when(same, F.col("_changed_on")).otherwise(F.lit(run_date).cast("date"))
    return page.join(old, "doc_id", "left").select(*page.columns, changed_on.alias("changed_on"))


def merge_daily_weather(responses: DataFrame, sites: DataFrame, target: DataFrame | None = None) -> DataFrame:
    return merge_weather(target, enrich_weather(unzip_daily_weather(responses), sites), DAILY_KEYS, DAILY_COLUMNS)


def merge_hourly_weather(responses: DataFrame, sites: DataFrame, target: DataFrame | None = None) -> DataFrame:
    return merge_weather(target, enrich_weather(unzip_hourly_weather(responses), sites), HOURLY_KEYS, HOURLY_COLUMNS)


def daily_weather_page(daily: DataFrame, cursor=None, limit: int | None = 500, drop_incomplete: bool = True) -> DataFrame:
    """Days after ``cursor`` by (date, site), limited, then rows without site or date dropped."""
    d = daily if cursor is None else daily.where(F.col("date") > F.lit(cursor).cast("date"))
    if limit is not None:
        d = d.orderBy("date", "sensor_set_id").limit(limit)
    if drop_incomplete:
        d = d.where(F.col("sensor_set_id").isNotNull() & F.col("date").isNotNull())
    return d.select(
        daily_doc_id(F.col("sensor_set_id"), F.col("date")).alias("doc_id"),
        F.col("date").cast("timestamp").alias("date"),
        *[c for c in DAILY_COLUMNS if c != "date"],
    )


def hourly_weather_page(hourly: DataFrame, cursor=None, limit: int | None = 200, drop_incomplete: bool = True) -> DataFrame:
    """Hours after ``cursor`` by (time, site), limited, then rows without site or time dropped."""
    h = hourly if cursor is None else hourly.where(F.col("time") > T.lit_ts(cursor))
    if limit is not None:
        h = h.orderBy("time", "sensor_set_id").limit(limit)
    if drop_incomplete:
        h = h.where(F.col("sensor_set_id").isNotNull() & F.col("time").isNotNull())
    return h.select(hourly_doc_id(F.col("sensor_set_id"), F.col("time")).alias("doc_id"), *HOURLY_COLUMNS)


def site_zones(sites: DataFrame) -> DataFrame:
    return sites.select("sensor_set_id", T.zone_or_utc(F.col("timezone")).alias("zone"))


def hourly_weather_for_day(hourly: DataFrame, sites: DataFrame, site: str | None = None, day=None) -> DataFrame:
    """Hourly rows of known sites with their local day in the site's zone (not the viewer's)."""
    h = hourly if site is None else hourly.where(F.col("sensor_set_id") == site)
    out = h.join(site_zones(sites), "sensor_set_id").select(
        "sensor_set_id", T.local_date(F.col("time"), F.col("zone")).alias("local_day"), "time", *HOURLY_MEASURES
    )
    if day is not None:
        out = out.where(F.col("local_day") == F.lit(day).cast("date"))
    return out


def daily_weather_for_day(daily: DataFrame, site: str, day) -> DataFrame:
    """Zero or one daily row of ``site`` on ``day``."""
    return daily.where((F.col("sensor_set_id") == site) & (F.col("date") == F.lit(day).cast("date"))).select(*DAILY_COLUMNS)


def first_weather_hour(hourly_days: DataFrame) -> DataFrame:
    """The earliest hourly row of each site-day."""
    return first_by(hourly_days, ["sensor_set_id", "local_day"], [F.col("time")])


def radiation_ceiling(hourly_days: DataFrame) -> DataFrame:
    """Greatest direct or shortwave radiation per site-day, rounded up to 100; 1000 when not positive."""
    m = F.max(F.greatest(F.coalesce("direct_radiation", F.lit(0.0)), F.coalesce("shortwave_radiation", F.lit(0.0))))
    g = hourly_days.groupBy("sensor_set_id", "local_day").agg(m.alias("_m"))
    ceiling = F.when(F.col("_m") > 0, F.ceil(F.col("_m") / 100) * 100).otherwise(F.lit(1000)).cast("double")
    return g.select("sensor_set_id", "local_day", ceiling.alias("ceiling"))


def weather_revisions(responses: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily measures whose latest fetch differs from the first one, per known site and date.

    Days are exported once, so these are the served values that are out of date.
    Of a date listed twice in one response the last position counts.
    """
    days = _daily_positions(responses, 0.0).where(F.col("date").isNotNull()).join(sites.select("sensor_set_id"), "sensor_set_id", "left_semi")
    measures = F.struct(*DAILY_MEASURES)
    ends = days.groupBy(*DAILY_KEYS).agg(
        F.min_by(measures, F.struct("requested_at", -F.col("_i"))).alias("_first"),
        F.max_by(measures, F.struct("requested_at", F.col("_i"))).alias("_last"),
        F.count_distinct("requested_at").alias("fetches"),
    )
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(f"_first.{m}").alias("first_value"), F.col(f"_last.{m}").alias("last_value")) for m in DAILY_MEASURES]
    return ends.select(*DAILY_KEYS, F.inline(F.array(*pairs)), "fetches").where("first_value != last_value")
