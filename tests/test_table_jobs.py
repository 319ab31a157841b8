"""Jobs that write tables: repeated and split runs, stops half-way, odd input and time zones."""

import datetime as dt
import json
import os
import subprocess
import sys
import textwrap

import pytest
from pyspark.sql import functions as F

from helpers import messages, rows, ts
from luxgrid import schemas as S
from luxgrid.functions import jsonv, times
from luxgrid.operators import analytics, ingest, minutes, series
from luxgrid.plans import ingest as ingest_jobs
from luxgrid.plans import series as series_jobs
from luxgrid.plans import weather as weather_jobs
from luxgrid.sources import storage, tables

RUNS = ["2026-03-07T01:00:00Z", "2026-03-07T02:00:00Z", "2026-03-07T03:00:00Z"]


def body(sensor, minute, light, **more):
    return json.dumps([{"sensor_id": sensor, "sensor_set_id": "s", "timestamp": f"2026-03-07T00:{minute:02d}:00Z", "light_intensity": light, **more}])


@pytest.fixture
def landed(spark):
    """Made-up bodies of three runs; each run also lands one without a reading, after those with one."""
    out = []
    for hour in range(3):
        for i in range(4):
            out.append((f"m{hour}{i}", body(f"a{i % 2}", hour * 10 + i, 10.0 * i), f"2026-03-07T0{hour}:1{i}:00Z"))
        out.append((f"x{hour}", '[{"sensor_id":"a0","status":"ping"}]', f"2026-03-07T0{hour}:30:00Z"))
    return messages(spark, out)


class Stopped(Exception):
    pass


@pytest.mark.parametrize("stop_at", [0, 1, 2])
def test_unnesting_survives_a_stop_before_the_run_is_recorded(spark, landed, tmp_path, monkeypatch, stop_at):
    whole, torn = str(tmp_path / "whole"), str(tmp_path / "torn")
    expected = rows(ingest_jobs.unnest_runs(spark, landed, RUNS, whole))
    assert len(expected) == 12
    real = storage.AppendTable.append

    def append(self, new, run):
        if run.startswith(f"r{stop_at:05d}") and self.path.endswith("readings"):
            # the rows reach the table, the record of the run does not
            new.write.partitionBy("reading_day").parquet(os.path.join(self.data_path, f"run={run}"))
            raise Stopped
        return real(self, new, run)

    monkeypatch.setattr(storage.AppendTable, "append", append)
    with pytest.raises(Stopped):
        ingest_jobs.unnest_runs(spark, landed, RUNS, torn)
    monkeypatch.undo()
    assert rows(ingest_jobs.unnest_runs(spark, landed, RUNS, torn)) == expected
    rejects = lambda path: sorted(r.message_id for r in spark.read.parquet(os.path.join(path, "rejects", "data")).collect())
    assert rejects(torn) == rejects(whole) == ["x0", "x1", "x2"]


def test_late_minutes_are_rebuilt_run_by_run(spark, tmp_path):
    late = messages(spark, [("1", body("a", 5, 7.0), "2026-03-07T00:30:00Z"), ("2", json.dumps([{"sensor_id": "a", "timestamp": "2026-03-07T00:04:59Z", "light_intensity": 3}]), "2026-03-07T01:30:00Z"), ("3", body("a", 4, 1.0), "2026-03-07T02:30:00Z")])
    readings = series_jobs.readings_by_day(ingest.explode_readings(late), str(tmp_path / "readings"))
    got = series_jobs.recompute_minutes_job(spark, readings, RUNS, str(tmp_path / "minutes"))
    columns = ["observation_minute", "sensor_id", "smoothed_light_intensity", "sensor_set_id"]
    assert rows(got, *columns) == rows(minutes.first_per_minute(readings), *columns)
    again = series_jobs.recompute_minutes_job(spark, readings, RUNS, str(tmp_path / "minutes"))
    assert rows(again) == rows(got)


def test_light_values_that_are_no_level_leave_the_others_alone(spark):
    values = [1e25, "NaN", True, "12.5", 7, "n/a", None, "Infinity"]
    df = messages(spark, [(str(i), body("a", i, v), "2026-03-07T01:00:00Z") for i, v in enumerate(values)])
    assert [r[0] for r in rows(ingest.explode_readings(df), "light_intensity")] == [12.5, 1e25, 7.0]
    assert rows(ingest.reject_reasons(df)) == [("a", "bad_light", 4), ("a", "no_light", 1)]
    served = series.rollup_15min(minutes.first_per_minute(ingest.explode_readings(df)).withColumn("last_updated", F.current_timestamp()))
    assert rows(served, "smoothed_light_intensity") == [(10,)]


def envelopes(df):
    return df.select("message_id", "ingestion_time", F.base64(F.encode("data", "UTF-8")).alias("payload"))


def test_rows_of_unknown_sites_are_reported(spark, tmp_path):
    sites = spark.createDataFrame([("a", "UTC", 1.0, 2.0)], S.SITES)
    hours = spark.createDataFrame([("a", ts(RUNS[0]), 1), ("z", ts(RUNS[0]), 2), ("z", ts(RUNS[0]), 3)], "sensor_set_id string, requested_at timestamp, n int")
    path = str(tmp_path / "errors")
    assert rows(weather_jobs.enrich_weather_job(spark, hours, sites, RUNS[1], path), "sensor_set_id", "n") == [("a", 1)]
    assert rows(spark.read.parquet(path), "sensor_set_id", "rows", "error") == [("z", 2, "unknown site")]


def test_correlation_and_fit_of_constant_sides(spark):
    """Constant light, constant radiation, a perfect line, and too few pairs."""
    sides = {"light": [(5.0, 1.0), (5.0, 2.0), (5.0, 3.0)], "sun": [(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "line": [(3.0, 1.0), (5.0, 2.0), (7.0, 3.0)], "two": [(1.0, 1.0), (2.0, 3.0)]}
    data = [("s", k, dt.date(2026, 3, 7), v, r) for k, pairs in sides.items() for v, r in pairs]
    pairs = spark.createDataFrame(data, "sensor_set_id string, sensor_id string, local_day date, value double, radiation double")
    got = {r.sensor_id: r.correlation for r in analytics.sensor_weather_correlation(pairs).collect()}
    assert got == {"light": None, "sun": None, "line": pytest.approx(1.0), "two": None}
    fits = {r.sensor_id: (r.pairs, r.slope, r.intercept, r.r2) for r in analytics.light_radiation_calibration(pairs).collect()}
    assert fits == {"light": (3, 0.0, 5.0, None), "line": (3, pytest.approx(2.0), pytest.approx(1.0), pytest.approx(1.0)), "two": (2, pytest.approx(0.5), pytest.approx(0.5), pytest.approx(1.0))}


def test_times_without_a_zone_are_refused():
    for value in (dt.datetime(2026, 3, 7), "2026-03-07T00:00:00"):
        with pytest.raises(ValueError, match="no time zone"):
            times.to_datetime(value)


def test_weather_export_is_the_same_in_any_zone(spark, data_dir, tmp_path):
    """The export runs in processes of different local time zones, which must not move its cursors."""
    script = textwrap.dedent("""
        import sys
        from pyspark.sql import SparkSession
        from luxgrid.plans import weather
        from luxgrid.sources import tables
        folder, checkpoints, out = sys.argv[1:]
        spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
                 .config("spark.sql.session.timeZone", "UTC").config("spark.checkpoint.dir", checkpoints).getOrCreate())
        runs = ["2026-03-08T12:00:00Z", "2026-03-09T12:00:00Z", "2026-03-10T12:00:00Z"]
        responses, sites = tables.weather_responses(spark, folder), tables.sites(spark, folder).limit(5)
        weather.export_weather_job(spark, responses, sites, runs, out).write.parquet(out + "/result")
    """)
    found = []
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for zone in ("UTC", "America/Chicago"):
        out = str(tmp_path / zone.replace("/", "-"))
        env = os.environ | {"TZ": zone, "PYTHONPATH": root}
        subprocess.run([sys.executable, "-c", script, os.path.join(data_dir, "sf0.001"), str(tmp_path / "ckpt"), out], env=env, check=True, capture_output=True, timeout=300)
        found.append(rows(spark.read.parquet(out + "/result")))
    assert found[0] and found[0] == found[1]


def test_messages_are_dealt_out_on_request(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    spark.conf.set(tables.MESSAGE_PARTITIONS, "5")
    try:
        assert tables.device_messages(spark, folder).rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset(tables.MESSAGE_PARTITIONS)


def test_landings_of_one_file_are_dealt_to_all_cores(spark):
    bodies = spark.range(100).select(F.col("id").cast("string").alias("message_id")).coalesce(1)
    dealt = tables.dealt_out(bodies)
    assert dealt.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert rows(dealt) == rows(bodies)


def test_a_run_of_unnesting_parses_bodies_once(spark, tmp_path, monkeypatch):
    parsed, real = [], jsonv.parse
    monkeypatch.setattr(jsonv, "parse", lambda text: parsed.append(text) or real(text))
    ingest_jobs.unnest_runs(spark, messages(spark, [("m", "[]", "2026-03-07T10:00:00Z")]), ["2026-03-07T12:00:00Z"], str(tmp_path))
    assert len(parsed) == 1
