"""15-minute series: rollup, document ids, paging, publishing and cursors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luxgrid.functions import times as T
from luxgrid.operators.tables import global_row_number, upsert

BUCKET_SECONDS = 900
GROUP_KEYS = ["sensor_id", "observation_minute", "sensor_set_id"]
SERIES_DOC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'+00:00'"


def series_doc_id(sensor: Column, bucket: Column) -> Column:
    """``<sensor>_<bucket start as yyyy-MM-ddTHH:mm:ss+00:00>`` (the site is not part of it)."""
    return F.concat(sensor, F.lit("_"), T.utc_text(bucket, SERIES_DOC_FORMAT))


def daily_doc_id(site: Column, day: Column) -> Column:
    return F.concat(site, F.lit("_"), F.date_format(day, "yyyy-MM-dd"))


def hourly_doc_id(site: Column, ts: Column) -> Column:
    return F.concat(site, F.lit("_"), T.utc_text(ts, "yyyy-MM-dd_HH"))


def exact_mean_half_even(value: Column) -> Column:
    """Mean computed in decimal (so summation order cannot flip a .5), rounded half to even.

    A value that no bigint could hold is no light level and is left out; null
    when nothing else is there.
    """
    served = F.when(F.abs(value) < float(1 << 62), value)
    return F.bround(F.avg(served.cast("decimal(38,16)")), 0).try_cast("bigint")


def rollup_15min(minutes: DataFrame, since=None) -> DataFrame:
    """Average minutes into epoch-aligned 900 s buckets per (sensor, bucket, site).

    With ``since``, only groups holding a minute updated after it are returned,
    and each is averaged over all of its minutes (a touched bucket is rebuilt
    in full).
    """
    m = minutes.withColumn("_bucket", T.floor_seconds(F.col("observation_minute"), BUCKET_SECONDS))
    grouped = m.groupBy("sensor_id", F.col("_bucket").alias("observation_minute"), "sensor_set_id").agg(
        exact_mean_half_even(F.col("smoothed_light_intensity")).alias("smoothed_light_intensity"),
        F.max("last_updated").alias("max_last_updated"),
    )
    if since is not None:
        since_col = since if isinstance(since, Column) else T.lit_ts(since)
        grouped = grouped.where(F.col("max_last_updated") > since_col)
    return grouped.select("sensor_id", "observation_minute", "sensor_set_id", "smoothed_light_intensity", "max_last_updated")


def quarter_rows(minutes: DataFrame) -> DataFrame:
    """One row per sensor and 15-minute bucket with its minutes, at most fifteen, as an array."""
    bucket = T.floor_seconds(F.col("observation_minute"), BUCKET_SECONDS).alias("quarter")
    minute = F.struct("observation_minute", "smoothed_light_intensity", "sensor_set_id", "last_updated")
    return minutes.groupBy("sensor_id", bucket).agg(F.collect_list(minute).alias("minutes"))


def corrected_quarters(quarters: DataFrame, new: DataFrame) -> DataFrame:
    """The rows of ``new`` with the minutes that ``quarters`` has beside theirs.

    A new minute takes the place of an old one, also where the sensor has moved
    to another site since, so no mean keeps a value that was replaced.
    """
    old = quarters.select(F.col("sensor_id").alias("_sensor"), F.col("quarter").alias("_quarter"), F.col("minutes").alias("_minutes"))
    both = new.join(old, F.col("sensor_id").eqNullSafe(F.col("_sensor")) & F.col("quarter").eqNullSafe(F.col("_quarter")), "left")
    replaced = F.transform("minutes", lambda m: m["observation_minute"])
    kept = F.filter("_minutes", lambda m: ~F.array_contains(replaced, m["observation_minute"]))
    return both.select("sensor_id", "quarter", F.concat("minutes", F.coalesce(kept, F.array().cast(new.schema["minutes"].dataType))).alias("minutes"))


def quarter_minutes(quarters: DataFrame) -> DataFrame:
    """The minutes that :func:`quarter_rows` has gathered, one row each."""
    return quarters.select("sensor_id", F.inline("minutes"))


def with_series_doc_id(groups: DataFrame) -> DataFrame:
    return groups.withColumn("doc_id", series_doc_id(F.col("sensor_id"), F.col("observation_minute")))


def series_documents(groups: DataFrame, by_update: bool = False) -> DataFrame:
    """One document per doc_id.

    Two groups share an id when a sensor changed site inside a bucket; the
    greater site wins (null lowest), or with ``by_update`` the later
    ``max_last_updated`` first.
    """
    g = with_series_doc_id(groups)
    order = [F.col("max_last_updated"), F.col("sensor_set_id").isNotNull(), F.col("sensor_set_id")] if by_update else [
        F.col("sensor_set_id").isNotNull(),
        F.col("sensor_set_id"),
    ]
    picked = g.groupBy("doc_id").agg(
        F.max_by(F.struct("sensor_id", "observation_minute", "smoothed_light_intensity", "sensor_set_id"), F.struct(*order)).alias("_d")
    )
    return picked.select("doc_id", "_d.sensor_id", "_d.observation_minute", "_d.smoothed_light_intensity", "_d.sensor_set_id")


def local_day_series(series: DataFrame, sites: DataFrame, site: str | None = None, day=None) -> DataFrame:
    """Series rows of known sites with the local calendar day of their site's zone."""
    zones = sites.select("sensor_set_id", T.zone_or_utc(F.col("timezone")).alias("_tz"))
    if site is not None:
        series = series.where(F.col("sensor_set_id") == site)
        zones = zones.where(F.col("sensor_set_id") == site)
    out = series.join(zones, "sensor_set_id").select(
        "doc_id",
        "sensor_id",
        "sensor_set_id",
        T.local_date(F.col("observation_minute"), F.col("_tz")).alias("local_day"),
        "observation_minute",
        "smoothed_light_intensity",
    )
    if day is not None:
        out = out.where(F.col("local_day") == F.lit(day).cast("date"))
    return out


def page_order() -> list[Column]:
    """Export order: max_last_updated, sensor, bucket, then site with null first."""
    return [
        F.col("max_last_updated"),
        F.col("sensor_id"),
        F.col("observation_minute"),
        F.col("sensor_set_id").isNotNull(),
        F.col("sensor_set_id"),
    ]


def _after_key(cursor: dict | None) -> Column:
    """Strictly after ``cursor`` in :func:`page_order` (a dict of the four key columns)."""
    if cursor is None:
        return F.lit(True)
    key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(page_order())])
    site = cursor.get("sensor_set_id")
    ck = F.struct(
        T.lit_ts(cursor["max_last_updated"]).alias("k0"),
        F.lit(cursor["sensor_id"]).alias("k1"),
        T.lit_ts(cursor["observation_minute"]).alias("k2"),
        F.lit(site is not None).alias("k3"),
        F.lit(site).cast("string").alias("k4"),
    )
    # the first comparison follows from the second, and scans can skip row groups by it
    return (F.col("max_last_updated") >= T.lit_ts(cursor["max_last_updated"])) & (key > ck)


def series_page(groups: DataFrame, cursor: dict | None = None, limit: int = 500) -> DataFrame:
    """The first ``limit`` groups strictly after ``cursor`` in export order (a top-k, not a full sort)."""
    g = with_series_doc_id(groups).where(_after_key(cursor))
    return g.orderBy(*page_order()).limit(limit).select(
        "doc_id", "sensor_id", "observation_minute", "sensor_set_id", "smoothed_light_intensity", "max_last_updated"
    )


def series_export_pages(groups: DataFrame, page_size: int = 500) -> DataFrame:
    """Every group with its page number when paging by ``page_size`` from a null cursor.

    Paging with the full sort key as cursor visits each group exactly once, in
    order, so page numbers equal ``position // page_size``.  One distributed
    global numbering replaces the page loop.
    """
    g = global_row_number(with_series_doc_id(groups), page_order(), "_pos")
    return g.select(
        F.floor(F.col("_pos") / page_size).cast("bigint").alias("page_no"),
        "doc_id",
        "sensor_id",
        "observation_minute",
        "sensor_set_id",
        "smoothed_light_intensity",
        "max_last_updated",
    )


def publish_documents(serving: DataFrame, page: DataFrame, key: str = "doc_id") -> DataFrame:
    """Replace documents by id: page rows plus serving rows whose id is not in the page."""
    return upsert(serving, page.select(*serving.columns), [key])


def advance_cursor(cursors: DataFrame, export_name: str, page: DataFrame, cursor_col: Column, key_col: Column, order: list[Column], now, moves: Column | None = None) -> DataFrame:
    """Move ``export_name``'s cursor to the page maximum, with the row count; an empty page changes nothing.

    ``moves`` marks rows that may move the cursor (all by default); the others
    are counted but do not move it.
    """
    moving = F.lit(True) if moves is None else moves
    agg = page.agg(
        F.max(F.when(moving, cursor_col)).alias("cursor"),
        F.max_by(F.when(moving, key_col), F.when(moving, F.struct(*order))).alias("cursor_key"),
        F.count(F.lit(1)).alias("rows_processed"),
    ).where(F.col("rows_processed") > 0)
    row = agg.select(F.lit(export_name).alias("export_name"), "cursor", "cursor_key", "rows_processed", T.lit_ts(now).alias("last_run"))
    return upsert(cursors, row, ["export_name"])


def document_id_counts(series_groups: DataFrame, daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Rows per (kind, doc_id) across the three serving kinds."""
    s = series_groups.select(F.lit("series").alias("kind"), series_doc_id(F.col("sensor_id"), F.col("observation_minute")).alias("doc_id"))
    d = daily.select(F.lit("daily").alias("kind"), daily_doc_id(F.col("sensor_set_id"), F.col("date")).alias("doc_id"))
    h = hourly.select(F.lit("hourly").alias("kind"), hourly_doc_id(F.col("sensor_set_id"), F.col("time")).alias("doc_id"))
    return s.unionByName(d).unionByName(h).groupBy("kind", "doc_id").agg(F.count(F.lit(1)).alias("source_rows"))
