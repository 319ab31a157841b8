"""Per-minute downsampling with per-sensor cursors.

The scheduled merge keeps, per (sensor, minute), the earliest reading it saw
after the sensor's cursor.  Two forms are provided:

* :func:`merge_minutes_step` is one scheduled run against the current table.
* :func:`merge_minutes_runs` computes the effect of a whole sequence of runs
  in one set-based pass.  A sensor's cursor before run ``i`` is the greatest
  minute below ``r_i`` among readings landed by ``r_{i-1}`` (or the epoch), so
  cursors follow from the readings alone; each minute then takes its value
  from the last run that touched it.  Cursor arrays hold one entry per run,
  so their size is bounded by the number of runs, never by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luxgrid.functions import times as T
from luxgrid.operators.ingest import arrival_order
from luxgrid.operators.tables import upsert

MINUTE_KEYS = ["sensor_id", "observation_minute"]


def _order() -> Column:
    return F.struct(F.col("timestamp"), *arrival_order())


def first_per_minute(readings: DataFrame) -> DataFrame:
    """Earliest reading per (sensor_id, minute); ties go to the earliest arrival.

    ``min_by`` aggregates partially on the map side, so a busy sensor is
    reduced before the shuffle.
    """
    picked = readings.groupBy("sensor_id", T.minute_of(F.col("timestamp")).alias("observation_minute")).agg(
        F.min_by(F.struct("light_intensity", "sensor_set_id"), _order()).alias("_v")
    )
    return picked.select(
        "observation_minute",
        "sensor_id",
        F.col("_v.light_intensity").alias("smoothed_light_intensity"),
        F.col("_v.sensor_set_id").alias("sensor_set_id"),
    )


def sensor_cursors(minutes: DataFrame, now) -> DataFrame:
    """Greatest minute strictly before ``now`` per sensor."""
    return (
        minutes.where(F.col("observation_minute") < T.lit_ts(now))
        .groupBy("sensor_id")
        .agg(F.max("observation_minute").alias("last_observation"))
    )


def readings_after_cursor(readings: DataFrame, cursors: DataFrame) -> DataFrame:
    """Readings strictly after their sensor's cursor (the epoch for a sensor without one)."""
    joined = readings.join(cursors, "sensor_id", "left")
    keep = F.col("timestamp") > F.coalesce(F.col("last_observation"), T.lit_ts(T.EPOCH))
    return joined.where(keep).select(*readings.columns)


def merge_minutes_step(minutes: DataFrame, readings: DataFrame, now) -> DataFrame:
    """One scheduled run at ``now``: reduce readings after each cursor and upsert them."""
    visible = readings.where(F.col("ingestion_time") <= T.lit_ts(now))
    fresh = first_per_minute(readings_after_cursor(visible, sensor_cursors(minutes, now)))
    fresh = fresh.withColumn("last_updated", T.lit_ts(now))
    return upsert(minutes.select(*fresh.columns), fresh, MINUTE_KEYS)


def _runs_array(runs: Sequence) -> Column:
    return F.array(*[T.lit_ts(r) for r in runs])


def _visibility(runs: Sequence, prev_run) -> Column:
    """Index of the first run that sees a row: 0 = already seen by ``prev_run``, 1..k = runs."""
    arr = _runs_array(runs)
    before = F.size(F.filter(arr, lambda r: r < F.col("ingestion_time"))) + 1
    idx = before
    if prev_run is not None:
        idx = F.when(F.col("ingestion_time") <= T.lit_ts(prev_run), F.lit(0)).otherwise(before)
    return F.when(F.col("ingestion_time").isNotNull() & (idx <= len(runs)), idx)


def merge_minutes_runs(readings: DataFrame, runs: Sequence, prev_run=None) -> DataFrame:
    """Minutes written by scheduled runs at ``runs`` (ascending), each row from its last run.

    ``readings`` is the whole readings table (every landing, old and new).
    ``prev_run`` is the time of the run before ``runs`` when earlier runs have
    already been applied; the result then holds the minutes to upsert.
    """
    runs = sorted(T.to_datetime(r) for r in runs)
    k = len(runs)
    arr = _runs_array(runs)
    r = readings.select(
        "sensor_id",
        "sensor_set_id",
        "timestamp",
        "light_intensity",
        "ingestion_time",
        "message_id",
        "pos",
        T.minute_of(F.col("timestamp")).alias("observation_minute"),
        _visibility(runs, prev_run).alias("vis"),
    ).where(F.col("vis").isNotNull())

    # First visibility of each minute, and the first run whose cursor may use it.
    mins = r.groupBy("sensor_id", "observation_minute").agg(F.min("vis").alias("v_min"))
    first_after = F.size(F.filter(arr, lambda x: x <= F.col("observation_minute"))) + 1
    mins = mins.withColumn("a", F.greatest(F.col("v_min") + 1, first_after))

    # Cursor of every run per sensor: running max of the minutes usable by then.
    steps = mins.where(F.col("a") <= k).groupBy("sensor_id", "a").agg(F.max("observation_minute").alias("m"))
    idx = F.sequence(F.lit(1), F.lit(k))
    epoch = T.lit_ts(T.EPOCH)
    cursors = steps.groupBy("sensor_id").agg(F.collect_list(F.struct("a", "m")).alias("_steps"))
    cursors = cursors.select(
        "sensor_id",
        F.transform(
            idx,
            lambda i: F.greatest(
                epoch,
                F.aggregate(
                    F.filter(F.col("_steps"), lambda s: s["a"] <= i),
                    F.lit(None).cast("timestamp"),
                    lambda acc, s: F.greatest(acc, s["m"]),
                ),
            ),
        ).alias("c"),
    )

    # Per minute: last run with cursor < minute, and last run with cursor == minute.
    no_cursor = F.array_repeat(epoch, k)
    info = mins.join(cursors, "sensor_id", "left").select(
        "sensor_id",
        "observation_minute",
        "v_min",
        F.coalesce(F.col("c"), no_cursor).alias("c"),
    )
    m = F.col("observation_minute")
    n_lt = F.size(F.filter(F.col("c"), lambda c: c < m))
    n_le = F.size(F.filter(F.col("c"), lambda c: c <= m))
    info = info.select(
        "sensor_id",
        "observation_minute",
        F.when(n_le > n_lt, n_le).alias("i_eq"),
        F.when((n_lt >= 1) & (F.col("v_min") <= n_lt), n_lt).alias("i_lt"),
    ).where(F.col("i_eq").isNotNull() | F.col("i_lt").isNotNull())

    joined = r.join(info, MINUTE_KEYS, "inner")
    order = _order()
    eq_ok = F.col("i_eq").isNotNull() & (F.col("vis") <= F.col("i_eq")) & (F.col("timestamp") > m)
    lt_ok = F.col("i_lt").isNotNull() & (F.col("vis") <= F.col("i_lt"))
    val = F.struct("light_intensity", "sensor_set_id")
    picked = joined.groupBy("sensor_id", "observation_minute").agg(
        F.min_by(F.when(eq_ok, val), F.when(eq_ok, order)).alias("_eq"),
        F.min_by(F.when(lt_ok, val), F.when(lt_ok, order)).alias("_lt"),
        F.first("i_eq").alias("i_eq"),
        F.first("i_lt").alias("i_lt"),
    )
    last = F.when(F.col("_eq").isNotNull(), F.col("i_eq")).otherwise(F.col("i_lt"))
    chosen = F.when(F.col("_eq").isNotNull(), F.col("_eq")).otherwise(F.col("_lt"))
    return picked.where(F.col("_eq").isNotNull() | F.col("_lt").isNotNull()).select(
        "observation_minute",
        "sensor_id",
        chosen["light_intensity"].alias("smoothed_light_intensity"),
        chosen["sensor_set_id"].alias("sensor_set_id"),
        F.element_at(arr, last).alias("last_updated"),
    )


def readings_to_keep(readings: DataFrame, run, prev_run) -> DataFrame:
    """The few readings per sensor that runs from ``run`` on can still use, ``prev_run`` being the one before it.

    A run uses no reading before its sensor's cursor, and cursors only move
    forward.  Of each minute from the cursor on, the first reading and the first
    one after the minute's start decide its value; those landed after ``prev_run``
    are kept apart, so that ``run`` itself can be repeated with more of them.
    """
    rows = readings.withColumn("_minute", T.minute_of(F.col("timestamp"))).withColumn("_new", F.col("ingestion_time") > T.lit_ts(prev_run))
    usable = F.when(~F.col("_new") & (F.col("_minute") < T.lit_ts(run)), F.col("_minute"))
    cursors = rows.groupBy("sensor_id").agg(F.greatest(T.lit_ts(T.EPOCH), F.max(usable)).alias("_cursor"))
    row = F.struct(*readings.columns)
    firsts = rows.groupBy("sensor_id", "_minute", "_new").agg(
        F.min_by(row, _order()).alias("_first"), F.min_by(row, F.when(F.col("timestamp") > F.col("_minute"), _order())).alias("_later")
    )
    kept = firsts.join(cursors, "sensor_id").where(F.col("_minute") >= F.col("_cursor"))
    return kept.select(F.explode(F.array_distinct(F.array_compact(F.array("_first", "_later")))).alias("_row")).select("_row.*")


def rebuilt_minutes(readings: DataFrame, now, prev_run=None) -> DataFrame:
    """Every minute touched by readings landed in (prev_run, now], from all its readings landed by ``now``."""
    visible = readings.where(F.col("ingestion_time") <= T.lit_ts(now))
    new = visible if prev_run is None else visible.where(F.col("ingestion_time") > T.lit_ts(prev_run))
    touched = new.select("sensor_id", T.minute_of(F.col("timestamp")).alias("observation_minute")).distinct()
    affected = visible.withColumn("observation_minute", T.minute_of(F.col("timestamp"))).join(touched, MINUTE_KEYS, "left_semi")
    return first_per_minute(affected.select(*readings.columns)).withColumn("last_updated", T.lit_ts(now))


def recompute_minutes_step(minutes: DataFrame, readings: DataFrame, now, prev_run=None) -> DataFrame:
    """``minutes`` after one run of :func:`rebuilt_minutes`."""
    rebuilt = rebuilt_minutes(readings, now, prev_run)
    return upsert(minutes.select(*rebuilt.columns), rebuilt, MINUTE_KEYS)


def recompute_minutes_runs(readings: DataFrame, runs: Sequence) -> DataFrame:
    """The table after recomputing runs at ``runs``: first_per_minute over everything landed by the last run.

    ``last_updated`` is the run at which the minute's last new reading landed.
    """
    runs = sorted(T.to_datetime(r) for r in runs)
    arr = _runs_array(runs)
    r = readings.withColumn("vis", _visibility(runs, None)).where(F.col("vis").isNotNull())
    firsts = first_per_minute(r)
    stamp = r.groupBy("sensor_id", T.minute_of(F.col("timestamp")).alias("observation_minute")).agg(
        F.max("vis").alias("_last")
    )
    return firsts.join(stamp, MINUTE_KEYS).select(
        "observation_minute", "sensor_id", "smoothed_light_intensity", "sensor_set_id", F.element_at(arr, F.col("_last")).alias("last_updated")
    )
