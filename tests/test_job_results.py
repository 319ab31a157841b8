"""Results of whole jobs, worked out by hand from a few made-up rows."""

import base64
import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from helpers import messages, rows, ts
from luxgrid.operators import ingest, minutes, series, state, views, weather
from luxgrid.plans import alerts as alert_jobs
from luxgrid.plans import ingest as ingest_jobs
from luxgrid.plans import series as series_jobs
from luxgrid.plans import views as view_jobs
from luxgrid.plans import weather as weather_jobs
from luxgrid.schemas import DAILY_MEASURES, HOURLY_MEASURES, SENSORS
from luxgrid.sources import storage
from test_weather import SITES, _responses

DAY = dt.date(2026, 3, 7)
AT = "2026-03-07T01:00:00Z"


def reading(sensor, time, light, site="s"):
    return {"sensor_id": sensor, "sensor_set_id": site, "timestamp": f"2026-03-07T{time}:00Z", "light_intensity": light}


# --- landing and data quality -----------------------------------------------

def test_bodies_land_once_and_old_ones_are_not_read(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path)
    first = [("list", '[{"a": 1}]', AT), ("object", '{"a": 1}', AT), ("number", "5", AT), ("cut", '[{"a"', AT), ("empty", "[]", AT)]
    later = [("untimed", "[1]", None), ("old", "[2]", "2020-01-01T00:00:00Z"), ("list", '[{"a": 1}]', AT)]
    for lot in (first, later, []):  # the last pass finds nothing new
        messages(spark, lot).coalesce(1).write.mode("append").parquet(source)
        ingest_jobs.land_messages(spark, source, f"{out}/raw", f"{out}/quarantine", f"{out}/checkpoints")
    landed = ingest_jobs.read_raw(spark, f"{out}/raw", AT)
    assert rows(landed, "message_id", "data", "ingest_date") == [
        ("list", '[{"a": 1}]', DAY), ("list", '[{"a": 1}]', DAY), ("object", '[{"a": 1}]', DAY), ("untimed", "[1]", None),
    ]
    assert rows(spark.read.parquet(f"{out}/quarantine"), "message_id", "reject_reason") == [
        ("cut", "invalid_json"), ("empty", "empty_array"), ("number", "wrong_type"),
    ]


def test_lateness_and_reporting_sensors(spark):
    start = ts(AT)
    data = [(str(i), 0, start + dt.timedelta(seconds=i), f"a{i % 3}", "s", start, 1.0) for i in range(1, 11)]
    data += [("early", 0, start - dt.timedelta(seconds=2.5), "b", None, start, 1.0), ("untimed", 0, None, "b", None, start, 1.0)]
    readings = spark.createDataFrame(data, "message_id string, pos int, ingestion_time timestamp, sensor_id string, sensor_set_id string, timestamp timestamp, light_intensity double")
    assert rows(ingest.lateness_quantiles(readings)) == [(None, 1, -2.5, -2.5, -2.5), ("s", 10, 5.0, 9.0, 10.0)]
    assert rows(ingest.distinct_sensors_per_site_day(readings)) == [(None, DAY, 1, 2), ("s", DAY, 3, 10)]


# --- state and status messages ------------------------------------------------

def test_envelopes_give_one_row_per_element(spark):
    encoded = lambda text: base64.b64encode(text.encode()).decode()
    data = [("list", encoded('[1, {"é": null}]')), ("null", encoded("null")), ("none", encoded("[]")), ("cut", encoded("[1")), ("raw", "*")]
    envelopes = spark.createDataFrame([(m, ts(AT), p) for m, p in data], "message_id string, ingestion_time timestamp, payload string")
    assert rows(state.decode_envelopes(envelopes), "message_id", "pos", "element") == [("list", 0, "1"), ("list", 1, '{"é":null}'), ("null", 0, "null")]


def test_one_bad_status_leaves_the_rest_of_its_message(spark, tmp_path):
    who = {"sensor_id": "a", "sensor_set_id": "s"}
    body = [who | {"status": "battery", "battery_percent": 52, "battery_voltage": 3.91}, who | {"status": 5}, who, 7, who]
    outbox = alert_jobs.route_status(spark, messages(spark, [("m", json.dumps(body), AT)]), str(tmp_path))
    assert rows(outbox, "pos", "channel", "kind", "title", "body") == [
        (0, "push", "battery", "Battery a: 52% (3.91V)", "Status: battery\nSite: s\nVoltage: 3.91V\nBattery: 52%\nWiFi: N/A dBm"),
    ]
    assert rows(spark.read.parquet(str(tmp_path / "status_log")), "pos", "kind") == [(0, "battery"), (1, "skipped")]
    assert rows(spark.read.parquet(str(tmp_path / "ping_summary")), "sensor_id", "data_point_count", "ping_positions") == [("a", 2, [2, 4])]


def test_details_need_the_site_the_sensor_is_registered_at(spark):
    sensors = spark.createDataFrame([("a", "s", 1.0, None), ("moved", "s", 2.0, 3.0), ("other", "t", None, None)], "sensor_id string, sensor_set_id string, position_x_ft double, position_y_ft double")
    latest = spark.createDataFrame(
        [("a", "s", 5.0, 90, -60, 70.5, ts(AT)), ("moved", "t", 6.0, 80, -61, 71.5, ts(AT)), ("unknown", "s", 7.0, 70, -62, 72.5, ts(AT))],
        "sensor_id string, sensor_set_id string, light_intensity double, battery_percent int, wifi_dbm int, chip_temp_f double, last_seen timestamp",
    )
    nothing = (None,) * 5
    here = [("s", "a", 1.0, None, 5.0, 90, -60, 70.5, ts(AT)), ("s", "moved", 2.0, 3.0, *nothing)]
    assert rows(state.sensor_details(sensors, latest)) == [*here, ("t", "other", None, None, *nothing)]
    assert rows(state.sensor_details(sensors, latest, "s")) == here


# --- served series --------------------------------------------------------------

def test_documents_that_share_an_id_are_counted(spark):
    quarter = ts("2026-03-07T12:15:00Z")
    groups = spark.createDataFrame([("a", quarter, "s"), ("a", quarter, "t"), ("b", quarter, None)], "sensor_id string, observation_minute timestamp, sensor_set_id string")
    days = spark.createDataFrame([("s", DAY)], "sensor_set_id string, date date")
    hours = spark.createDataFrame([("s", ts("2026-03-07T09:00:00Z"))], "sensor_set_id string, time timestamp")
    assert rows(series.document_id_counts(groups, days, hours)) == [
        ("daily", "s_2026-03-07", 1), ("hourly", "s_2026-03-07_09", 1),
        ("series", "a_2026-03-07T12:15:00+00:00", 2), ("series", "b_2026-03-07T12:15:00+00:00", 1),
    ]


class Stopped(Exception):
    pass


@pytest.mark.parametrize("table", ["minutes", "series"])
def test_an_export_that_stopped_goes_on_where_it_was(spark, tmp_path, monkeypatch, table):
    """The second run ends after the table has changed and before that is recorded."""
    bodies = [(f"m{h}{i}", json.dumps([reading(f"a{i % 2}", f"0{h}:{i * 9:02d}", 10 * h + i)]), f"2026-03-07T0{h}:55:00Z") for h in range(3) for i in range(6)]
    landed = messages(spark, bodies)
    runs = ["2026-03-07T01:00:00Z", "2026-03-07T02:00:00Z", "2026-03-07T03:00:00Z"]
    expected = rows(series_jobs.export_series_job(spark, landed, runs, str(tmp_path / "whole")))
    firsts = minutes.first_per_minute(ingest.explode_readings(landed)).withColumn("last_updated", F.lit(0).cast("timestamp"))
    assert expected == rows(series.series_documents(series.rollup_15min(firsts)))
    real = storage.KeyedTable._mark

    def mark(self, run):
        if run.startswith("r00001") and self.path.endswith(table):
            raise Stopped
        real(self, run)

    torn = str(tmp_path / "torn")
    monkeypatch.setattr(storage.KeyedTable, "_mark", mark)
    with pytest.raises(Stopped):
        series_jobs.export_series_job(spark, landed, runs, torn)
    monkeypatch.undo()
    assert rows(series_jobs.export_series_job(spark, landed, runs, torn)) == expected
    cursor = lambda path: rows(spark.read.parquet(os.path.join(path, "export_cursors")))
    assert cursor(torn) == cursor(str(tmp_path / "whole"))


def test_cursors_of_silent_sensors_are_kept_without_reading_their_days(spark, tmp_path):
    """One sensor falls silent, one is dated ahead of its landing, one brings a late reading after each."""
    day = lambda d, t="00:30": f"2026-03-{d:02d}T{t}:00Z"
    items = [("silent", day(1), day(1)), ("ahead", day(4), day(1)), ("ahead", day(2), day(2)), ("busy", day(1), day(1))]
    items += [("busy", day(d), day(d)) for d in (2, 3, 5)] + [("silent", day(1, "00:10"), day(5)), ("busy", day(4, "00:10"), day(5)), ("ahead", day(3), day(5))]
    data = [(str(i), 0, ts(landed), sensor, "s", ts(dated), float(i)) for i, (sensor, dated, landed) in enumerate(items)]
    found = spark.createDataFrame(data, "message_id string, pos int, ingestion_time timestamp, sensor_id string, sensor_set_id string, timestamp timestamp, light_intensity double")
    readings = series_jobs.readings_by_day(found, str(tmp_path / "readings"))
    runs = [ts(day(d, "12:00")) for d in range(1, 7)]
    read = []
    table = series_jobs.minutes_table(spark, str(tmp_path / "minutes"))
    real = table.read_from
    table.read_from = lambda start: read.append(start) or real(start)
    for i in range(len(runs)):
        series_jobs.merge_run(table, readings, runs, i)
    assert read == [r.date() for r in runs[:-1]]
    assert len(table.read_from(dt.date(2026, 3, 5)).inputFiles()) > 0
    assert "PartitionFilters: [isnotnull(_part" in table.read_from(dt.date(2026, 3, 5))._jdf.queryExecution().toString()
    columns = ["sensor_id", "observation_minute", "smoothed_light_intensity", "last_updated"]
    assert rows(table.read(), *columns) == rows(minutes.merge_minutes_runs(found, runs), *columns)
    left = storage.CarriedTable(spark, str(tmp_path / "minutes" / "_last_minutes"), series_jobs.LAST_MINUTES).before(len(runs))
    assert rows(left) == [("ahead", ts(day(4))), ("busy", ts(day(5))), ("silent", ts(day(1)))]


def test_pages_skip_what_was_updated_before_their_cursor(spark, tmp_path):
    """Groups of four updates, several of them tied, are paged from a table in export order."""
    base = ts("2026-03-07T00:00:00Z")
    data = [(f"a{i % 7}", base + dt.timedelta(minutes=15 * (i // 7)), None if i % 5 else "s", i, base + dt.timedelta(hours=i % 4)) for i in range(60)]
    table = series_jobs.paging_table(spark.createDataFrame(data, series_jobs.SERIES_GROUPS), str(tmp_path / "groups"))
    order = lambda r: (r[4], r[0], r[1], r[2] is not None, r[2] or "")
    cursor, seen = None, []
    while True:
        page = series.series_page(table, cursor, 13)
        if cursor is not None:
            assert "GreaterThanOrEqual(max_last_updated" in page._jdf.queryExecution().toString()
        found = [(r.sensor_id, r.observation_minute.astimezone(dt.timezone.utc), r.sensor_set_id, r.smoothed_light_intensity, r.max_last_updated.astimezone(dt.timezone.utc)) for r in page.collect()]
        if not found:
            break
        seen += found
        cursor = dict(zip(["sensor_id", "observation_minute", "sensor_set_id", "value", "max_last_updated"], found[-1], strict=True))
    assert seen == sorted(data, key=order)


# --- weather and day views ---------------------------------------------------------

def test_import_reports_unknown_sites_and_repeats_without_effect(spark, tmp_path):
    sites = spark.createDataFrame(*SITES)
    fetched = _responses(spark, ["2026-03-07T00:00"], [4.0]).unionByName(_responses(spark, ["2026-03-07T00:00"], [5.0], site="gone"))
    fetched = fetched.unionByName(_responses(spark, ["n/a"], [6.0], at="2026-03-06T08:00:00Z"))
    for run in ("first", "again"):
        daily = weather_jobs.import_weather_job(spark, fetched, sites, str(tmp_path), run)
        assert rows(daily, "sensor_set_id", "date", "last_updated") == [("s1", DAY, ts("2026-03-08T08:00:00Z"))]
        assert rows(spark.read.parquet(str(tmp_path / "hourly" / "data")), "sensor_set_id", "temperature_2m") == [("s1", 4.0)]
        errors = spark.read.parquet(str(tmp_path / "errors" / run))
        assert sorted(r.sensor_set_id for r in errors.collect()) == ["gone", "s1"]
    assert rows(weather.daily_weather_for_day(daily, "s1", "2026-03-07")) == rows(daily.select(*weather.DAILY_COLUMNS))
    assert weather.daily_weather_for_day(daily, "s1", "2026-03-08").count() == weather.daily_weather_for_day(daily, "S1", "2026-03-07").count() == 0


def test_first_hour_and_chart_ceilings(spark):
    hour = lambda h: ts(f"2026-03-07T{h:02d}:00:00Z")
    data = [("s", DAY, hour(7), 10.0, None), ("s", DAY, hour(6), 300.5, 20.0), ("dark", DAY, hour(6), None, 0.0), ("even", DAY, hour(6), 5.0, 400.0)]
    hours = spark.createDataFrame(data, "sensor_set_id string, local_day date, time timestamp, direct_radiation double, shortwave_radiation double")
    assert rows(weather.first_weather_hour(hours)) == sorted(data[1:], key=lambda r: r[0])
    assert rows(weather.radiation_ceiling(hours)) == [("dark", DAY, 1000.0), ("even", DAY, 400.0), ("s", DAY, 400.0)]
    values = [("s", DAY, [None, 1001]), ("s", DAY, [3, 2]), ("dark", DAY, [0, None]), ("even", DAY, [2000]), ("none", DAY, [])]
    pivot = spark.createDataFrame(values, "sensor_set_id string, local_day date, values array<bigint>")
    assert rows(views.intensity_ceiling(pivot)) == [("dark", DAY, 10000), ("even", DAY, 2000), ("none", DAY, 10000), ("s", DAY, 2000)]


def test_heat_map_of_a_site_with_one_sensor(spark, tmp_path):
    """Every cell has the sensor's value; only the later frame lies between sunrise and sunset."""
    site = lambda time, light: reading("a", time, light, "s1")
    tables = {
        "device_messages": messages(spark, [("m", json.dumps([site("07:05", 500), site("12:35", 1000)]), "2026-03-07T13:00:00Z")]),
        "sensors": spark.createDataFrame([("a", 10.0, 20.0, *[None] * 5, "s1")], SENSORS),
        "sites": spark.createDataFrame(*SITES),
        "weather_responses": _responses(spark, ["2026-03-07T00:00"], [1.0]),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    cells = view_jobs.site_day_heatmap(spark, str(tmp_path))
    frames = cells.groupBy("local_day", "frame_index", "observation_minute", F.round("value", 6), "in_daylight").agg(F.count_distinct("x", "y"))
    assert rows(frames) == [
        (DAY, 0, ts("2026-03-07T07:00:00Z"), 500.0, False, 133 * 33), (DAY, 1, ts("2026-03-07T12:30:00Z"), 1000.0, True, 133 * 33),
    ]
    assert cells.select("frame_index", "r", "g", "b").distinct().count() == 2
