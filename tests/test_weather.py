import datetime as dt

from helpers import rows, ts
from luxgrid.operators import weather as wx
from luxgrid.plans import daily_runs
from luxgrid.schemas import DAILY_MEASURES, HOURLY_MEASURES
from luxgrid.sources import tables


def _responses(spark, hourly_time, temps, daily_time=("2026-03-07",), sunrise=("2026-03-07T12:30",), site="s1", at="2026-03-08T08:00:00Z"):
    hourly = {"time": list(hourly_time), **{m: (list(temps) if m == "temperature_2m" else [1.0] * len(hourly_time)) for m in HOURLY_MEASURES}}
    daily = {"time": list(daily_time), "sunrise": list(sunrise), "sunset": ["2026-03-07T23:50"], **{m: [None] for m in DAILY_MEASURES}}
    row = (site, ts(at), dt.date(2026, 3, 7), dt.date(2026, 3, 8), 1.0, 2.0, 3.0, "GMT", 0, daily, hourly)
    schema = (
        "sensor_set_id string, requested_at timestamp, start_date date, end_date date, latitude double, longitude double, elevation double, timezone string, utc_offset_seconds int, "
        "daily struct<time: array<string>, sunrise: array<string>, sunset: array<string>, " + ", ".join(f"{m}: array<double>" for m in DAILY_MEASURES) + ">, "
        "hourly struct<time: array<string>, " + ", ".join(f"{m}: array<double>" for m in HOURLY_MEASURES) + ">"
    )
    return spark.createDataFrame([row], schema)


def test_unzip_hourly_skips_bad_times_and_pads(spark):
    r = _responses(spark, ["2026-03-07T00:00", "T24:00", "2026-03-07T02:00"], [1.5, 2.5])
    got = rows(wx.unzip_hourly_weather(r), "time", "temperature_2m")
    assert got == [(ts("2026-03-07T00:00:00Z"), 1.5), (ts("2026-03-07T02:00:00Z"), 0.0)]
    assert wx.empty_hourly_responses(r).count() == 0
    assert wx.empty_hourly_responses(_responses(spark, ["", "n/a"], [1.0])).count() == 1


def test_unzip_daily_fills_and_bad_sunrise(spark):
    r = _responses(spark, ["2026-03-07T00:00"], [1.0], sunrise=("",))
    d = wx.unzip_daily_weather(r).collect()[0]
    assert d["sunrise"] is None and d["sunset"] is not None and d["rain_sum"] == 0.0


def test_merge_keeps_latest_request_and_pages(spark):
    sites = spark.createDataFrame([("s1", "America/Chicago", 1.0, 2.0)], "sensor_set_id string, timezone string, latitude double, longitude double")
    old = _responses(spark, ["2026-03-07T00:00"], [1.0], at="2026-03-07T08:00:00Z")
    new = _responses(spark, ["2026-03-07T00:00"], [9.0], at="2026-03-08T08:00:00Z")
    other = _responses(spark, ["2026-03-07T00:00"], [5.0], site="gone")
    hourly = wx.merge_hourly_weather(old.unionByName(new).unionByName(other), sites)
    assert rows(hourly, "sensor_set_id", "temperature_2m", "last_updated") == [("s1", 9.0, ts("2026-03-08T08:00:00Z"))]
    page = wx.hourly_weather_page(hourly, None, 200).collect()[0]
    assert page["doc_id"] == "s1_2026-03-07_00"
    daily = wx.merge_daily_weather(new, sites)
    dp = wx.daily_weather_page(daily, "2026-03-06", 500).collect()[0]
    assert dp["doc_id"] == "s1_2026-03-07" and dp["date"].isoformat().startswith("2026-03-07T00:00")
    assert wx.daily_weather_page(daily, "2026-03-07", 500).count() == 0


def test_weather_requests_default_range(spark):
    sites = spark.createDataFrame([("s1", "UTC", 1.0, 2.0), ("s2", None, None, None)], "sensor_set_id string, timezone string, latitude double, longitude double")
    r = wx.weather_requests(sites, "2026-03-08T02:00:00Z").collect()
    assert [(x["sensor_set_id"], str(x["start_date"]), str(x["end_date"])) for x in r] == [("s1", "2026-03-07", "2026-03-08")]


SITES = [("s1", "America/Chicago", 1.0, 2.0)], "sensor_set_id string, timezone string, latitude double, longitude double"


def test_nightly_runs_serve_revisions(spark, tmp_path):
    sites = spark.createDataFrame(*SITES)
    fetch = lambda at, temp, **kw: _responses(spark, ["2026-03-07T00:00"], [temp], at=at, **kw)
    first, second = fetch("2026-03-07T08:00:00Z", 1.0), fetch("2026-03-08T08:00:00Z", 9.0, sunrise=("2026-03-07T12:31",))
    third, gone = fetch("2026-03-09T08:00:00Z", 9.0, sunrise=("2026-03-07T12:31",)), fetch("2026-03-09T08:00:00Z", 5.0, site="gone")
    both_days = fetch("2026-03-08T08:00:00Z", 9.0, site="s1", daily_time=("2026-03-08", None), sunrise=("2026-03-08T12:29", ""))
    fetched = first.unionByName(second).unionByName(second).unionByName(third).unionByName(gone).unionByName(both_days)
    for _ in range(2):  # repeating the runs changes nothing
        served = daily_runs.refresh_weather_job(spark, fetched, sites, str(tmp_path))
        assert rows(served, "doc_id", "sunrise", "last_updated", "changed_on") == [
            ("s1_2026-03-07", ts("2026-03-07T12:31:00Z"), ts("2026-03-09T08:00:00Z"), dt.date(2026, 3, 8)),
            ("s1_2026-03-08", ts("2026-03-08T12:29:00Z"), ts("2026-03-08T08:00:00Z"), dt.date(2026, 3, 8)),
        ]
        hours = spark.read.parquet(str(tmp_path / "served_hourly" / "data"))
        assert rows(hours, "doc_id", "temperature_2m", "changed_on") == [("s1_2026-03-07_00", 9.0, dt.date(2026, 3, 8))]
        errors = spark.read.parquet(str(tmp_path / "errors" / "data"))
        assert rows(errors, "sensor_set_id", "error") == [("gone", "unknown site")]


def test_nightly_runs_equal_one_import(spark, data_dir, tmp_path):
    for name in ("sf0.001", "odd"):
        folder = f"{data_dir}/{name}"
        responses, sites = tables.weather_responses(spark, folder), tables.sites(spark, folder)
        served = daily_runs.refresh_weather_job(spark, responses, sites, str(tmp_path / name)).drop("changed_on")
        assert rows(served) == rows(wx.daily_weather_page(wx.fetched_days(responses, sites), None, None).select(*served.columns))
