"""Missing minutes, outages filled in later, moved sensors, revised weather and light expected elsewhere, worked out by hand."""

import datetime as dt
import os

from helpers import rows, ts
from luxgrid.functions.times import lit_ts
from luxgrid.operators import analytics, coverage, spatial
from luxgrid.operators import weather as wx
from luxgrid.sources import tables

READING = "message_id string, pos int, ingestion_time timestamp, sensor_id string, sensor_set_id string, timestamp timestamp, light_intensity double"
POINT = "sensor_set_id string, observation_minute timestamp, sensor_id string, x double, y double, value bigint"
LANDED = "2026-03-12T00:00:00Z"


def readings(spark, items):
    """Readings from (sensor, site, time[, landing time])."""
    data = [(f"m{i}", 0, ts((landed or [LANDED])[0]), sensor, site, ts(t), 1.0) for i, (sensor, site, t, *landed) in enumerate(items)]
    return spark.createDataFrame(data, READING)


def test_gaps_are_split_at_local_midnight_and_silent_days_have_rows(spark):
    got = readings(spark, [
        ("a", "s", "2026-03-08T05:57:10Z"), ("a", "s", "2026-03-08T05:57:40Z"), ("a", "s", "2026-03-08T06:03:00Z"), ("a", "s", "2026-03-08T06:05:00Z"),
        ("u", "x", "2026-03-07T23:59:00Z"), ("u", "x", "2026-03-09T00:00:59Z"),
        ("a", "s", "1999-01-01T00:00:00Z"), ("a", "s", "2026-03-20T00:00:00Z"), ("", "s", "2026-03-08T00:00:00Z"),
    ])
    sensors = spark.createDataFrame([("a", "s")], "sensor_id string, sensor_set_id string")
    sites = spark.createDataFrame([("s", "America/Chicago")], "sensor_set_id string, timezone string")
    d = lambda n: dt.date(2026, 3, n)
    assert rows(coverage.minute_gaps(got, sensors, sites)) == [
        ("a", d(7), 2, 2, ts("2026-03-08T05:58:00Z")),
        ("a", d(8), 4, 3, ts("2026-03-08T06:00:00Z")),
        ("u", d(7), 0, 0, None),
        ("u", d(8), 1440, 1440, ts("2026-03-08T00:00:00Z")),
        ("u", d(9), 0, 0, None),
    ]


def test_outages_count_whole_minutes_with_a_later_delivery(spark):
    outage = "sensor_set_id string, sensor_id string, last_ping timestamp, recovered_at timestamp"
    outages = spark.createDataFrame([
        ("s", "a", ts("2026-03-07T23:57:30Z"), ts("2026-03-08T00:20:30Z")), ("s", None, ts("2026-03-08T00:00:00Z"), None), (None, "b", ts("2026-03-08T00:00:00Z"), None),
    ], outage)
    got = readings(spark, [("a", "t", f"2026-03-0{t}Z") for t in ("7T23:57:59", "7T23:58:00", "7T23:58:30", "8T00:00:00", "8T00:19:59", "8T00:20:00")]
                   + [("a", "t", "2026-03-08T00:10:00Z", "2026-03-08T00:09:00Z")])
    found = coverage.outage_coverage(outages, got, ts("2026-03-08T00:40:00Z"))
    assert rows(found, "sensor_id", "silent_minutes", "covered_minutes") == [(None, 40, 0), ("a", 22, 3), ("b", 40, 0)]


def test_a_sensor_that_returns_to_a_site_gets_a_new_stay(spark):
    at = lambda day, h: f"2026-03-0{day}T{h:02d}:00:00Z"
    items = [("a", "s", at(7, 1)), ("a", "s", at(7, 2)), ("a", "t", at(7, 3)), ("a", "s", at(7, 4)), ("a", "s", at(8, 1)), ("a", "S", at(9, 1)), ("a", "", at(8, 2)), ("b", "t", at(7, 1))]
    late = [("a", "late", at(7, 2), "2026-03-12T01:00:00Z")]
    got = coverage.sensor_site_history(readings(spark, items + late))
    assert rows(got) == [
        ("a", "S", ts(at(9, 1)), None, 1), ("a", "s", ts(at(7, 1)), ts(at(7, 3)), 2), ("a", "s", ts(at(7, 4)), ts(at(9, 1)), 2),
        ("a", "t", ts(at(7, 3)), ts(at(7, 4)), 1), ("b", "t", ts(at(7, 1)), None, 1),
    ]


def test_revisions_end_at_the_merged_weather(spark, data_dir):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_dir, name)
        responses, sites = tables.weather_responses(spark, folder), tables.sites(spark, folder)
        found = wx.weather_revisions(responses, sites).collect()
        merged = {(r.date, r.sensor_set_id): r for r in wx.merge_daily_weather(responses, sites).collect()}
        assert found and all(merged[r.date, r.sensor_set_id][r.measure] == r.last_value != r.first_value and r.fetches > 1 for r in found)
        assert rows(wx.weather_revisions(responses.union(responses), sites)) == rows(wx.weather_revisions(responses, sites))


def test_forecast_is_dark_without_radiation(spark):
    lines = spark.createDataFrame([("s", "a", 2.0, -100.0)], "sensor_set_id string, sensor_id string, slope double, intercept double")
    hours = spark.createDataFrame([("s", ts(f"2026-03-08T{h:02d}:00:00Z"), r) for h, r in ((9, 500.0), (10, 0.0), (11, 20.0), (12, 300.0))], "sensor_set_id string, time timestamp, shortwave_radiation double")
    got = analytics.light_forecast(lines, hours, ts("2026-03-08T09:00:00Z"))
    assert rows(got, "radiation", "expected_light") == [(0.0, 0.0), (20.0, 0.0), (300.0, 500.0)]


def test_each_of_two_sensors_is_estimated_by_the_other(spark):
    at = lambda m: ts(f"2026-03-08T12:{m:02d}:00Z")
    points = spark.createDataFrame([("s", at(0), "a", 1.0, 1.0, 100), ("s", at(0), "b", 9.0, None, 300), ("s", at(15), "a", 1.0, 1.0, 50), ("s", at(15), "b", 9.0, None, None)], POINT)
    assert rows(spatial.heatmap_accuracy(points)) == [("s", "a", 1, 100.0, 200.0, 200.0), ("s", "b", 1, 300.0, -200.0, 200.0)]
    three = points.where("value is not null").union(spark.createDataFrame([("s", at(0), "c", 1.0, 3.0, 0)], POINT))
    got = {r.sensor_id: r.mean_error for r in spatial.heatmap_accuracy(three).collect()}
    near, far = 1 / 4, 1 / 65
    assert abs(got["a"] - (300 * far / (near + far) - 100)) < 1e-9


def test_light_map_of_one_sensor_is_its_daily_dose(spark):
    day = dt.date(2026, 3, 8)
    points = spark.createDataFrame([("s", ts(f"2026-03-08T12:{15 * i:02d}:00Z"), "a", 5.0, 5.0, v) for i, v in enumerate((100, 300, 0))], POINT)
    frames = points.select("sensor_set_id", "observation_minute").withColumn("local_day", lit_ts("2026-03-08T00:00:00Z").cast("date"))
    got = spatial.light_map(spatial.interpolated_frames(points), frames).collect()
    assert len(got) == 133 * 33 and {(r.local_day, r.frames, round(r.lux_hours, 9)) for r in got} == {(day, 3, 100.0)}
