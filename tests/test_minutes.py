import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from helpers import messages, rows, ts
from luxgrid import schemas as S
from luxgrid.operators import ingest as ing
from luxgrid.operators import minutes as mins
from luxgrid.operators import series
from luxgrid.operators.tables import upsert
from luxgrid.plans import series as series_jobs
from luxgrid.sources import tables
from luxgrid.streaming.jobs import run_after


def _readings(spark, items):
    """Readings from (timestamp, value, ingestion_time, site) tuples of sensor 'a'."""
    data = [(f"m{i}", 0, ts(ing_t), "a", site, ts(t), float(v)) for i, (t, v, ing_t, site) in enumerate(items)]
    return spark.createDataFrame(data, S.READINGS)


def test_first_per_minute_keeps_earliest(spark):
    r = _readings(spark, [("2026-03-07T10:00:05Z", 1, "2026-03-07T10:05:00Z", "s"), ("2026-03-07T10:00:20Z", 9, "2026-03-07T10:05:00Z", "s"), ("2026-03-07T10:01:00Z", 4, "2026-03-07T10:05:00Z", "s")])
    got = rows(mins.first_per_minute(r), "observation_minute", "smoothed_light_intensity")
    assert got == [(ts("2026-03-07T10:00:00Z"), 1.0), (ts("2026-03-07T10:01:00Z"), 4.0)]


def test_merge_drops_readings_at_or_before_cursor(spark):
    first = [("2026-03-07T10:00:05Z", 1, "2026-03-07T10:02:00Z", "s"), ("2026-03-07T10:00:20Z", 9, "2026-03-07T10:02:00Z", "s"), ("2026-03-07T10:01:00Z", 4, "2026-03-07T10:02:00Z", "s")]
    late = [("2026-03-07T10:00:01Z", 7, "2026-03-07T10:20:00Z", "s"), ("2026-03-07T10:01:15Z", 6, "2026-03-07T10:20:00Z", "s")]
    r = _readings(spark, first + late)
    empty = spark.createDataFrame([], S.MINUTES)
    t1 = mins.merge_minutes_step(empty, r, "2026-03-07T10:15:00Z")
    t2 = mins.merge_minutes_step(t1, r, "2026-03-07T10:30:00Z")
    got = rows(t2, "observation_minute", "smoothed_light_intensity")
    assert got == [(ts("2026-03-07T10:00:00Z"), 1.0), (ts("2026-03-07T10:01:00Z"), 6.0)]
    closed = mins.merge_minutes_runs(r, ["2026-03-07T10:15:00Z", "2026-03-07T10:30:00Z"])
    assert rows(closed, "observation_minute", "smoothed_light_intensity") == got
    rec = mins.recompute_minutes_step(mins.recompute_minutes_step(empty, r, "2026-03-07T10:15:00Z"), r, "2026-03-07T10:30:00Z", "2026-03-07T10:15:00Z")
    assert rows(rec, "observation_minute", "smoothed_light_intensity") == [(ts("2026-03-07T10:00:00Z"), 7.0), (ts("2026-03-07T10:01:00Z"), 4.0)]


def _random_readings(spark, seed, n=400):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 7, tzinfo=dt.timezone.utc)
    data = []
    for i in range(n):
        t = base + dt.timedelta(seconds=rnd.randrange(0, 6 * 3600))
        if rnd.random() < 0.1:
            t = t.replace(second=0, microsecond=0)
        lag = rnd.choice([60, 120, 300, 900, 3600, 7200]) if rnd.random() < 0.3 else 30
        landed = t + dt.timedelta(seconds=lag)
        if rnd.random() < 0.05:
            t = t + dt.timedelta(days=1)  # a clock running a day ahead
        data.append((f"m{i:04d}", rnd.randrange(3), landed, rnd.choice(["a", "b", "c"]), rnd.choice(["s1", "s2", None]), t, float(rnd.randrange(100))))
    return spark.createDataFrame(data, S.READINGS)


def test_closed_form_equals_scheduled_runs(spark):
    r = _random_readings(spark, 7)
    base = dt.datetime(2026, 3, 7, tzinfo=dt.timezone.utc)
    runs = [base + dt.timedelta(minutes=45 * k) for k in range(1, 12)]
    table = spark.createDataFrame([], S.MINUTES)
    for run in runs:
        table = mins.merge_minutes_step(table, r, run).checkpoint()
    cols = ["observation_minute", "sensor_id", "smoothed_light_intensity", "sensor_set_id", "last_updated"]
    stepped = rows(table, *cols)
    closed = rows(mins.merge_minutes_runs(r, runs), *cols)
    assert closed == stepped
    # Continuing from a previous run gives the rows to upsert for the remaining runs.
    head = mins.merge_minutes_runs(r, runs[:5])
    tail = mins.merge_minutes_runs(r, runs[5:], prev_run=runs[4])
    assert rows(upsert(head, tail, mins.MINUTE_KEYS), *cols) == stepped


def test_recompute_runs_equal_one_full_run(spark):
    r = _random_readings(spark, 11)
    base = dt.datetime(2026, 3, 7, tzinfo=dt.timezone.utc)
    runs = [base + dt.timedelta(hours=k) for k in range(1, 9)]
    table = spark.createDataFrame([], S.MINUTES)
    prev = None
    for run in runs:
        table = mins.recompute_minutes_step(table, r, run, prev).checkpoint()
        prev = run
    visible = r.where(F.col("ingestion_time") <= runs[-1])
    cols = ["observation_minute", "sensor_id", "smoothed_light_intensity", "sensor_set_id"]
    assert rows(table, *cols) == rows(mins.first_per_minute(visible), *cols)
    assert rows(mins.recompute_minutes_runs(r, runs), *cols, "last_updated") == rows(table, *cols, "last_updated")


def test_closed_form_on_table_sample(spark, data_dir):
    r = ing.explode_readings(tables.device_messages(spark, os.path.join(data_dir, "sf0.001"))).cache()
    runs = [dt.datetime(2026, 3, 7, tzinfo=dt.timezone.utc) + dt.timedelta(hours=6 * k) for k in range(1, 14)]
    table = spark.createDataFrame([], S.MINUTES)
    for run in runs:
        table = mins.merge_minutes_step(table, r, run).checkpoint()
    cols = ["observation_minute", "sensor_id", "smoothed_light_intensity", "sensor_set_id", "last_updated"]
    assert rows(mins.merge_minutes_runs(r, runs), *cols) == rows(table, *cols)


def test_merge_job_equals_closed_form_across_days(spark, tmp_path):
    """Late readings, clocks a day ahead and runs on two days; then only changed groups are averaged again."""
    base = dt.datetime(2026, 3, 7, tzinfo=dt.timezone.utc)
    runs = [base + dt.timedelta(hours=h) for h in (2, 4, 7, 26, 31)]
    r = series_jobs.readings_by_day(_random_readings(spark, 11), str(tmp_path / "readings"))
    cols = ["observation_minute", "sensor_id", "smoothed_light_intensity", "sensor_set_id", "last_updated"]
    table = series_jobs.merge_minutes_job(spark, r, runs, str(tmp_path / "minutes"))
    assert rows(table, *cols) == rows(mins.merge_minutes_runs(r, runs), *cols)

    for since in (None, runs[1], runs[3], runs[4]):
        cursors = spark.createDataFrame([("sensor_readings", since)], "export_name string, cursor timestamp")
        touched = series_jobs.touched_groups(series_jobs.minutes_table(spark, str(tmp_path / "minutes")), cursors)
        assert rows(touched) == rows(series.rollup_15min(table, since=since))


def test_runs_need_only_the_readings_kept_for_them(spark):
    """Landings arrive in lots that also end within a run's interval; each lot meets only what the one before has left."""
    r = _random_readings(spark, 5).cache()
    base, step = dt.datetime(2026, 3, 7, tzinfo=dt.timezone.utc), dt.timedelta(minutes=45)
    cuts = [base, *[base + dt.timedelta(minutes=m) for m in (100, 110, 180, 300)], base + dt.timedelta(days=1)]
    kept, table, last = r.limit(0), spark.createDataFrame([], S.MINUTES), None
    for lo, hi in zip(cuts, cuts[1:]):
        landed = r.where((F.col("ingestion_time") > F.lit(lo)) & (F.col("ingestion_time") <= F.lit(hi)))
        pool = kept.unionByName(landed)
        end = min(-(-(hi - base) // step), 12)
        runs = [base + step * k for k in range(last or 1, end + 1)]
        prev = base + step * (last - 1) if last else None
        table = upsert(table, mins.merge_minutes_runs(pool, runs, prev), mins.MINUTE_KEYS).checkpoint()
        kept, last = mins.readings_to_keep(pool, runs[-1], runs[-1] - step).checkpoint(), end
        assert kept.count() < 60
    cols = ["observation_minute", "sensor_id", "smoothed_light_intensity", "sensor_set_id", "last_updated"]
    assert rows(table, *cols) == rows(mins.merge_minutes_runs(r, [base + step * k for k in range(1, 13)]), *cols)


def test_a_landing_on_the_quarter_hour_belongs_to_its_run():
    assert [run_after(ts(f"2026-03-07T{t}Z")) for t in ("00:15:00", "00:15:00.000001", "00:00:01")] == [
        ts(f"2026-03-07T{t}Z") for t in ("00:15:00", "00:30:00", "00:15:00")
    ]
