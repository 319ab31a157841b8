import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import as_utc, rows, ts
from luxgrid.operators import spatial as sp
from luxgrid.operators import views as vw
from luxgrid.plans import views

DAY = dt.date(2026, 3, 8)


def test_asof_weather_keeps_matched_nulls(spark):
    pivot = spark.createDataFrame(
        [("s", DAY, ts(f"2026-03-08T{t}:00Z"), ["a"], [1]) for t in ("08:45", "09:00", "09:45", "10:15")],
        "sensor_set_id string, local_day date, observation_minute timestamp, sensor_ids array<string>, values array<bigint>",
    )
    hourly = spark.createDataFrame(
        [("s", DAY, ts("2026-03-08T09:00:00Z"), 100.0, 100.0), ("s", DAY, ts("2026-03-08T10:00:00Z"), None, None)],
        "sensor_set_id string, local_day date, time timestamp, direct_radiation double, shortwave_radiation double",
    )
    got = rows(vw.asof_weather(pivot, hourly), "observation_minute", "direct_radiation")
    assert [v for _, v in got] == [None, 100.0, 100.0, None]
    timeline = vw.combined_timeline(pivot, hourly)
    assert timeline.count() == 5  # 10:00 has no chart row and is added


def test_daylight_frames_nearest(spark):
    frames = spark.createDataFrame(
        [("s", DAY, ts(f"2026-03-08T{t}:00Z"), i) for i, t in enumerate(("06:00", "06:30", "07:00"))],
        "sensor_set_id string, local_day date, observation_minute timestamp, frame_index int",
    )
    daily = spark.createDataFrame([(DAY, "s", ts("2026-03-08T06:15:00Z"), ts("2026-03-08T06:45:00Z"))], "date date, sensor_set_id string, sunrise timestamp, sunset timestamp")
    r = vw.daylight_frames(frames, daily).collect()[0]
    assert (r["sunrise_index"], r["sunset_index"]) == (0, 2)
    none = vw.daylight_frames(frames, daily.limit(0)).collect()[0]
    assert (none["sunrise_index"], none["sunset_index"]) == (0, 2)


def test_day_axis_on_dst_day(spark):
    sites = spark.createDataFrame([("s", "America/Chicago", 1.0, 1.0), ("u", "", None, None)], "sensor_set_id string, timezone string, latitude double, longitude double")
    out = {r["sensor_set_id"]: r for r in vw.day_axis(sites, DAY).collect()}
    s = out["s"]
    assert s["day_start"].astimezone(dt.timezone.utc) == ts("2026-03-08T06:00:00Z")
    assert s["day_end"].astimezone(dt.timezone.utc) == ts("2026-03-09T04:59:59.999Z")
    assert len(s["ticks"]) == 24 and s["ticks"][-1].astimezone(dt.timezone.utc) == ts("2026-03-09T05:00:00Z")
    assert out["u"]["day_start"].astimezone(dt.timezone.utc) == ts("2026-03-08T00:00:00Z")


def test_list_sites_defaults_and_selection(spark):
    sites = spark.createDataFrame([("b", "America/Chicago", 1.0, 2.0), ("a", None, None, None), ("c", "", 3.0, 4.0)], "sensor_set_id string, timezone string, latitude double, longitude double")
    out = {r["sensor_set_id"]: r for r in vw.list_sites(sites, "zzz").collect()}
    assert out["a"]["timezone"] == "UTC" and out["c"]["timezone"] == "UTC" and out["a"]["is_selected"]
    assert [r["sensor_set_id"] for r in vw.list_sites(sites, "c").collect() if r["is_selected"]] == ["c"]


def test_pivot_and_frames_on_dst_day(spark):
    series = spark.createDataFrame(
        [("d1", "a", "s", DAY, ts("2026-03-08T16:00:00Z"), 250), ("d2", "b", "s", DAY, ts("2026-03-08T16:00:00Z"), 260), ("d3", "a", "s", DAY, ts("2026-03-08T15:00:00Z"), 150)],
        "doc_id string, sensor_id string, sensor_set_id string, local_day date, observation_minute timestamp, smoothed_light_intensity bigint",
    )
    sensors = spark.createDataFrame([("b", "s"), ("a", "s")], "sensor_id string, sensor_set_id string")
    pivot = rows(vw.pivot_series(series, sensors), "observation_minute", "sensor_ids", "values")
    assert pivot == [(ts("2026-03-08T15:00:00Z"), ["a", "b"], [150, None]), (ts("2026-03-08T16:00:00Z"), ["a", "b"], [250, 260])]
    frames = rows(vw.frame_index(series), "observation_minute", "frame_index")
    assert frames == [(ts("2026-03-08T15:00:00Z"), 0), (ts("2026-03-08T16:00:00Z"), 1)]
    maps = {r["observation_minute"].astimezone(dt.timezone.utc): r["readings"] for r in vw.frame_maps(series).collect()}
    assert maps[ts("2026-03-08T15:00:00Z")] == {"a": 150}


def test_idw_and_colours(spark):
    pts = spark.createDataFrame(
        [("s", ts("2026-03-08T12:00:00Z"), "p1", 10.0, 20.0, 5000), ("s", ts("2026-03-08T12:00:00Z"), "p2", 30.0, 40.0, 0), ("s", ts("2026-03-08T12:00:00Z"), "p3", 50.0, 60.0, None)],
        "sensor_set_id string, observation_minute timestamp, sensor_id string, x double, y double, value bigint",
    )
    grid = sp.idw_grid(pts)
    assert grid.count() == 133 * 33
    cells = {(r["x"], r["y"]): r["value"] for r in grid.where("(x = 0 and y = 0) or (x = 20 and y = 29)").collect()}
    assert abs(cells[(0, 0)] - 4189.0727) < 1e-3 and abs(cells[(20, 29)] - 2500.0) < 1e-9
    lo, hi = grid.agg({"value": "min"}).first()[0], grid.agg({"value": "max"}).first()[0]
    assert 0 <= lo and hi <= 5000
    peaks = spark.createDataFrame([("s", DAY, 10000)], "sensor_set_id string, local_day date, peak bigint")
    colored = sp.color_cells(grid.join(peaks, "sensor_set_id"))
    rgb = {(r["x"], r["y"]): (r["r"], r["g"], r["b"]) for r in colored.where("(x = 0 and y = 0) or (x = 20 and y = 29)").collect()}
    assert rgb[(0, 0)] == (124, 124, 90) and rgb[(20, 29)] == (87, 91, 76)
    assert sp.idw_grid(pts.where("value is null")).count() == 0


def test_one_day_is_read_from_the_written_series(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    served = views.SiteDays(spark, folder).serve(str(tmp_path / "series"))
    site, day = served.series().where("local_day is not null").select("sensor_set_id", "local_day").orderBy("local_day", "sensor_set_id").first()
    chosen = (F.col("sensor_set_id") == site) & (F.col("local_day") == F.lit(day))
    one = served.series(site, day)
    assert rows(one) == rows(views.SiteDays(spark, folder).series().where(chosen))
    assert "PartitionFilters: [isnotnull(utc_day" in one._jdf.queryExecution().toString()
    assert rows(views.levels_view(served, site, day)) == rows(views.levels_view(served).where(chosen))


def test_values_of_thousands_of_sensors_stand_at_their_places(spark):
    ids = [f"x{i:04d}" for i in range(3000)]
    sensors = spark.createDataFrame([(i, "s") for i in ids], "sensor_id string, sensor_set_id string")
    seen = {ts("2026-03-08T12:00:00Z"): [0, 5, 6, 2999], ts("2026-03-08T12:15:00Z"): [7], ts("2026-03-08T12:30:00Z"): []}
    data = [("s", dt.date(2026, 3, 8), t, "stranger", 1) for t in seen] + [("s", dt.date(2026, 3, 8), t, ids[i], None if i == 5 else i) for t, own in seen.items() for i in own]
    series = spark.createDataFrame(data, "sensor_set_id string, local_day date, observation_minute timestamp, sensor_id string, smoothed_light_intensity bigint")
    got = {as_utc(r.observation_minute): r for r in vw.pivot_series(series, sensors).collect()}
    assert set(got) == set(seen)
    for t, own in seen.items():
        assert got[t].sensor_ids == ids
        assert got[t]["values"] == [i if i in own and i != 5 else None for i in range(3000)]


def test_weather_between_quarter_hours(spark):
    """Chart and weather times off the grid, a gap of hours, and a day whose last weather row holds to its end."""
    day, other = dt.date(2026, 3, 8), dt.date(2026, 3, 9)
    at = lambda t: ts(f"2026-03-08T{t}:00Z")
    weather = [("s", day, at("01:07"), 1.0, None), ("s", day, at("01:10"), 2.0, 2.5), ("s", day, at("09:00"), None, 3.5), ("s", other, at("23:50"), 9.0, 9.0)]
    hours = spark.createDataFrame(weather, "sensor_set_id string, local_day date, time timestamp, direct_radiation double, shortwave_radiation double")
    charts = [("s", day, at(t)) for t in ("01:06", "01:07", "01:12", "08:59", "09:00", "23:59")]
    found = vw.asof_weather(spark.createDataFrame(charts, "sensor_set_id string, local_day date, observation_minute timestamp"), hours)
    assert [r[1:] for r in rows(found, "observation_minute", "direct_radiation", "shortwave_radiation")] == [
        (None, None), (1.0, None), (2.0, 2.5), (2.0, 2.5), (None, 3.5), (None, 3.5),
    ]


def test_frames_keep_their_columns_without_a_join_of_cells(spark):
    times = [ts("2026-03-08T05:45:00Z"), ts("2026-03-08T06:00:00Z")]
    points = spark.createDataFrame(
        [("s", t, sensor, x, 1.0, v) for v, t in enumerate(times, 5) for sensor, x in (("a", 1.0), ("b", None))],
        "sensor_set_id string, observation_minute timestamp, sensor_id string, x double, y double, value bigint",
    )
    frames = spark.createDataFrame(
        [("s", times[0], DAY - dt.timedelta(days=1), 2**60 + 1), ("s", times[1], DAY, None), ("s", times[1], None, 3)],
        "sensor_set_id string, observation_minute timestamp, local_day date, peak bigint",
    )
    got = sp.interpolated_frames(points, about=frames)
    assert rows(got) == rows(sp.interpolated_frames(points).join(frames, sp.FRAME))
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan[: plan.index("FlatMapGroupsInPandas")]


def test_site_days_are_interpolated_by_several_tasks(spark):
    noon = [(f"s{i}", ts("2026-03-08T12:00:00Z"), "p", 10.0, 20.0, 5000) for i in range(16)]
    frames = sp.interpolated_frames(spark.createDataFrame(noon, "sensor_set_id string, observation_minute timestamp, sensor_id string, x double, y double, value bigint"))
    tasks = [r["task"] for r in frames.select(F.spark_partition_id().alias("task")).collect()]
    assert len(tasks) == 16 and len(set(tasks)) > 1
