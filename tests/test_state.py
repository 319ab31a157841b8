import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from helpers import largest_method, messages, rows, ts
from luxgrid.functions import times as T
from luxgrid.operators import ingest as ing
from luxgrid.functions import jsonv as J
from luxgrid.operators import state as st


def _ok(spark, bodies):
    return st.parse_telemetry(st.message_values(messages(spark, bodies))).where(F.col("outcome") == "ok")


def test_parse_telemetry_outcomes(spark):
    elems = [
        {"sensor_id": "a", "timestamp": "2026-03-07T10:00:00Z", "light_intensity": 5, "battery_percent": 80},
        {"sensor_id": "", "timestamp": "2026-03-07T10:00:00Z"},
        {"sensor_id": "a"},
        {"sensor_id": "a", "timestamp": "soon"},
        {"sensor_id": "a", "timestamp": "2026-03-07T10:00:00Z", "light_intensity": "5"},
        {"sensor_id": "a", "timestamp": "2026-03-07T10:00:00Z", "battery_percent": 80.5},
        {"sensor_id": "a", "timestamp": "2026-03-07T10:00:00Z", "status": None},
        7,
    ]
    df = messages(spark, [("m", json.dumps(elems), "2026-03-07T10:05:00Z")])
    got = [r["outcome"] for r in st.parse_telemetry(st.message_values(df)).orderBy("pos").collect()]
    assert got == ["ok", "skipped", "skipped", "error", "error", "error", "ok", "skipped"]


def test_filtered_telemetry_is_compiled(spark):
    assert 0 < largest_method(_ok(spark, [("m", "[]", None)])) < 8000


def test_latest_state_follows_arrival_not_event_time(spark):
    first = [{"sensor_id": "a", "sensor_set_id": "s", "timestamp": "2026-03-07T10:05:00Z", "light_intensity": 5, "battery_percent": 80}]
    second = [{"sensor_id": "a", "sensor_set_id": "", "timestamp": "2026-03-07T10:00:00Z", "light_intensity": 3}]
    ok = _ok(spark, [("1", json.dumps(first), "2026-03-07T10:06:00Z"), ("2", json.dumps(second), "2026-03-07T10:07:00Z")])
    r = st.latest_state(ok).collect()[0]
    assert r["light_intensity"] == 3 and r["light_intensity_timestamp"].isoformat().startswith("2026-03-07T10:00")
    assert r["battery_percent"] == 80 and r["battery_percent_timestamp"].isoformat().startswith("2026-03-07T10:05")
    assert r["timestamp"].isoformat().startswith("2026-03-07T10:00") and r["sensor_set_id"] == "s"


def test_history_merge_law(spark):
    e = lambda v, extra=None: json.dumps([{"sensor_id": "a", "timestamp": "2026-03-07T10:00:00Z", "light_intensity": v, **(extra or {})}])
    bodies = [("1", e(1, {"battery_percent": 50}), "2026-03-07T10:01:00Z"), ("2", e(2), "2026-03-07T10:02:00Z"), ("3", e(3), "2026-03-07T10:03:00Z")]
    ok = _ok(spark, bodies)
    whole = st.upsert_history(ok)
    cut = T.lit_ts("2026-03-07T10:02:00Z")
    stepwise = st.merge_history(st.upsert_history(ok.where(F.col("ingestion_time") <= cut)), ok.where(F.col("ingestion_time") > cut))
    assert rows(whole) == rows(stepwise)
    r = whole.collect()[0]
    assert r["light_intensity"] == 3 and r["battery_percent"] is None


def test_change_feed_equals_snapshot_comparisons(spark):
    # Made-up landings of three sensors over four minutes; sensor c moves from s1 to s2.
    def body(sid, site, t):
        return json.dumps([{"sensor_id": sid, "sensor_set_id": site, "timestamp": t, "light_intensity": 1.0}])
    bodies = [
        ("1", body("a", "s1", "2026-03-07T10:00:00Z"), "2026-03-07T10:00:10Z"),
        ("2", body("c", "s1", "2026-03-07T10:00:00Z"), "2026-03-07T10:00:20Z"),
        ("3", body("b", "s2", "2026-03-07T10:01:00Z"), "2026-03-07T10:01:30Z"),
        ("4", body("c", "s2", "2026-03-07T10:02:00Z"), "2026-03-07T10:02:05Z"),
        ("5", body("a", "s1", "2026-03-07T10:03:00Z"), "2026-03-07T10:03:40Z"),
        ("5", body("a", "s1", "2026-03-07T10:03:00Z"), "2026-03-07T10:03:40Z"),
    ]
    ok = _ok(spark, bodies).cache()
    feed = rows(st.change_feed(ok), "batch_end", "sensor_set_id", "sensor_id", "last_seen", "light_intensity")
    ends = ["2026-03-07T10:01:00Z", "2026-03-07T10:02:00Z", "2026-03-07T10:03:00Z", "2026-03-07T10:04:00Z"]
    expected = []
    prev = st.latest_state(ok.limit(0))
    for end in ends:
        snap = st.latest_state(ok.where(F.col("ingestion_time") < T.lit_ts(end)))
        ch = st.snapshot_changes(prev, snap).where("changed")
        expected += [(ts(end),) + r for r in rows(ch, "sensor_set_id", "sensor_id", "last_seen", "light_intensity")]
        prev = snap
    assert sorted(feed, key=str) == sorted(expected, key=str)


def test_snapshot_changes_heartbeat(spark):
    bodies = [("1", json.dumps([{"sensor_id": "a", "sensor_set_id": "s", "timestamp": "2026-03-07T10:00:00Z"}]), "2026-03-07T10:00:10Z")]
    ok = _ok(spark, bodies)
    snap = st.latest_state(ok)
    out = st.snapshot_changes(snap, snap).collect()
    assert [(r["sensor_set_id"], r["changed"], r["sensor_id"]) for r in out] == [("s", False, None)]


def test_latest_readings_iso_text(spark):
    bodies = [("1", json.dumps([{"sensor_id": "a", "timestamp": "2026-03-07T10:00:00.5Z", "light_intensity": 1}]), "2026-03-07T10:00:10Z")]
    r = st.latest_readings(st.latest_state(_ok(spark, bodies))).collect()[0]
    assert r["light_intensity_timestamp"] == "2026-03-07T10:00:00.500000"
    assert r["last_seen"] == "2026-03-07T10:00:10"


def test_a_repeated_key_keeps_its_last_value_and_the_other_elements(spark):
    # Made-up body whose first object names light_intensity twice.
    body = '[{"sensor_id": "a", "timestamp": "2026-03-07T10:00:00Z", "light_intensity": 1, "light_intensity": 2}, {"sensor_id": "b", "timestamp": "2026-03-07T10:00:00Z", "light_intensity": 3}]'
    landed = messages(spark, [("1", body, "2026-03-07T10:00:10Z")])
    ok = st.parse_telemetry(st.message_values(landed)).where("outcome = 'ok'")
    assert rows(ok, "sensor_id", "light_intensity") == [("a", 2.0), ("b", 3.0)]
    assert rows(ing.explode_readings(landed), "sensor_id", "light_intensity") == [("a", 2.0), ("b", 3.0)]
    assert ing.validate_payloads(landed).where("accepted").count() == 1


def _random_telemetry(spark, seed, n=150):
    """Made-up telemetry of six sensors that change sites and leave out values."""
    rnd = random.Random(seed)
    bodies = []
    for i in range(n):
        element = {"sensor_id": rnd.choice("abcdef"), "timestamp": "2026-03-07T10:00:00Z", "sensor_set_id": rnd.choice(["s1", "s1", "s2", "s3", "", None])}
        if rnd.random() < 0.6:
            element["light_intensity"] = i
        at = rnd.randrange(1200)
        bodies.append((str(i), json.dumps([element]), f"2026-03-07T10:{at // 60:02d}:{at % 60:02d}Z"))
    return _ok(spark, bodies)


def test_the_change_feed_needs_only_the_rows_kept_for_it(spark):
    ok = _random_telemetry(spark, 3).drop("outcome").cache()
    cols = ["batch_end", "sensor_set_id", "sensor_id", "last_seen", "light_intensity"]
    kept, until, found = ok.limit(0), None, {}
    for lo, hi in zip(("10:00:00", "10:04:30", "10:04:40", "10:11:00"), ("10:04:30", "10:04:40", "10:11:00", "10:30:00")):
        landed = ok.where((F.col("ingestion_time") >= T.lit_ts(f"2026-03-07T{lo}Z")) & (F.col("ingestion_time") < T.lit_ts(f"2026-03-07T{hi}Z")))
        pool = kept.unionByName(landed)
        new = [r for r in rows(st.change_feed(pool), *cols) if until is None or r[0] >= until]
        found = {end: own for end, own in found.items() if until is None or end < until}
        for r in new:
            found.setdefault(r[0], []).append(r)
        last = ts(f"2026-03-07T{hi}Z").replace(second=0)
        since = last - dt.timedelta(minutes=1) if hi.endswith(":00") else last
        kept, until = st.telemetry_to_keep(pool, since).checkpoint(), since + dt.timedelta(minutes=1)
        assert kept.count() <= 6 * 6
    assert sorted((r for own in found.values() for r in own), key=str) == sorted(rows(st.change_feed(ok), *cols), key=str)


def test_changed_sites_equal_those_of_a_full_comparison(spark):
    schema = "sensor_set_id string, sensor_id string, last_seen timestamp, light_intensity double"
    rnd = random.Random(1)

    def snapshot():
        sensors = {(f"s{rnd.randrange(40)}", f"x{rnd.randrange(3)}") for _ in range(60)}
        return {key: rnd.choice([None, ts("2026-03-07T10:00:00Z"), ts("2026-03-07T10:01:00Z")]) for key in sensors}

    old, new = snapshot(), snapshot()
    old.update({k: v for k, v in new.items() if k[0] < "s2"})
    frame = lambda snap: spark.createDataFrame([(*k, v, 1.0) for k, v in snap.items()], schema)
    of = lambda snap, site: {k: v for k, v in snap.items() if k[0] == site}
    expected = {site: of(old, site) != of(new, site) for site, _ in new}
    got = st.snapshot_changes(frame(old), frame(new)).collect()
    assert {r.sensor_set_id: r.changed for r in got} == expected and len(set(expected.values())) == 2
    assert sum(r.changed for r in got) == sum(expected[site] for site, _ in new)


def test_a_flat_battery_trend_projects_no_time(spark):
    level = lambda i: 99 if i == 5 else 100
    elements = [{"sensor_id": "a", "timestamp": f"2026-03-0{1 + i * 5 // 24}T{i * 5 % 24:02d}:00:00Z", "battery_percent": level(i)} for i in range(11)]
    falling = [{"sensor_id": "b", "timestamp": f"2026-03-{1 + i:02d}T00:00:00Z", "battery_percent": 90 - i} for i in range(10)]
    ok = _ok(spark, [("1", json.dumps(elements + falling), "2026-03-20T00:00:00Z")])
    got = {r.sensor_id: r for r in st.battery_life_forecast(ok).collect()}
    assert got["a"].projected_empty is None and got["a"].points == 11
    assert abs(got["b"].slope_per_day + 1) < 1e-6 and str(got["b"].projected_empty)[:7] in ("2026-05", "2026-06")


def test_bodies_read_at_once_give_the_same_telemetry(spark):
    at = '"sensor_id": "s1", "timestamp": "2026-03-07T10:00:00Z"'
    bodies = [
        f'[{{{at}, "light_intensity": 12.50, "battery_percent": 74}}, null, {{{at}, "wifi_dbm": -60, "light_intensity": null}}]',
        f'{{{at}, "chip_temp_c": 1e2, "status": "ok", "other": true}}',
        f'[{{{at}, "battery_percent": 3000000000}}, {{"sensor_id": "", "timestamp": "2026-03-07"}}, {{"sensor_id": "s2", "timestamp": "2026-03-07"}}]',
        f'[{{{at}, "light_intensity": "7", "light_intensity": 8}}, {{{at}, "light\\u005fintensity": 9}}]',
        f'[{{{at}, "light_intensity": "12"}}, {{{at}, "light_intensity": 3}}, 5, {{"sensor_id": 6, "timestamp": "2026-03-07 10:00:00"}}]',
        f'[{{{at}, "battery_percent": 7.5}}, {{{at}, "light_intensity": NaN}}]',
        f'[{{{at}, "nested": {{"light_intensity": "x"}}}}]',
        "[]", "7", "no json",
    ]
    landed = messages(spark, [(f"m{n}", body, "2026-03-07T10:00:05Z") for n, body in enumerate(bodies)])
    at_once, one_by_one = (
        df.select(*st.telemetry_columns()).orderBy("message_id", "pos").collect()
        for df in (st.message_telemetry(landed), st.parse_telemetry(st.message_values(landed)))
    )
    assert at_once == one_by_one
    outcomes = [r["outcome"] for r in at_once if r["message_id"] == "m0"]
    assert outcomes == ["ok", "skipped", "ok"]
    typed = landed.select(J.all_typed(J.parse(F.col("data")), st.ELEMENT_TYPES)).collect()
    assert [r[0] for r in typed] == [True, True, True, True, False, False, False, False, False, False]


def test_latest_state_needs_only_the_last_rows_of_each_sensor(spark):
    ok = _random_telemetry(spark, 3).drop("outcome").cache()
    early = ok.where(F.col("ingestion_time") < T.lit_ts("2026-03-07T10:05:00Z"))
    kept = st.last_rows(st.last_rows(ok.subtract(early)).unionByName(early))  # whatever the order in which they come
    assert rows(st.latest_state(kept)) == rows(st.latest_state(ok))


def _reading(sensor, second, **more):
    return {"sensor_id": sensor, "sensor_set_id": "s", "timestamp": f"2026-03-07T10:00:{second:02d}Z", **more}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_outcomes_are_counted_without_sorting_elements(spark):
    landed = messages(spark, [("m", json.dumps([_reading("a", 1), 7, {**_reading("a", 1), "timestamp": "soon"}]), f"2026-03-07T10:0{n}:00Z") for n in range(2)])
    counts = st.ingest_outcomes(st.message_telemetry(landed), st.parseable_messages(landed))
    assert "SortAggregate" not in _plan(counts)
    assert [tuple(r) for r in counts.collect()] == [("m", 1, 1, 1)]


def test_elements_without_a_field_can_be_left_out(spark):
    body = [_reading("a", 1), _reading("a", 2, battery_percent=70), _reading("a", 3, battery_percent=None)]
    landed = messages(spark, [("m", json.dumps(body), "2026-03-07T10:05:00Z")])
    kept = st.message_telemetry(landed, given="battery_percent").collect()
    assert [(r["pos"], r["battery_percent"]) for r in kept] == [(1, 70)]
