import json

from pyspark.sql import functions as F

from helpers import messages, rows, ts
from luxgrid.operators import ingest as ing


def test_validate_payloads_cases(spark):
    # Made-up bodies covering each acceptance rule.
    bodies = [
        ("1", '[{"foo": "bar"}]', "2026-03-07T00:00:00Z"),
        ("2", ' {"sensor_id": "s", "sensor_set_id": "x", "timestamp": "2026-03-07T00:00:00Z", "status": "[boot] a\\n[boot] b"} ', "2026-03-07T00:00:00Z"),
        ("3", "[]", "2026-03-07T00:00:00Z"),
        ("4", '"hello"', "2026-03-07T00:00:00Z"),
        ("5", "null", None),
        ("6", "12", None),
        ("7", '[{"a": 1}', None),
        ("8", "{}", None),
    ]
    out = {r["message_id"]: r for r in ing.validate_payloads(messages(spark, bodies)).collect()}
    assert out["1"]["accepted"] and json.loads(out["1"]["data"]) == [{"foo": "bar"}]
    assert out["2"]["accepted"] and json.loads(out["2"]["data"])[0]["sensor_id"] == "s"
    assert out["3"]["reject_reason"] == "empty_array" and out["3"]["data"] is None
    assert out["4"]["reject_reason"] == "wrong_type"
    assert out["5"]["reject_reason"] == "invalid_json"
    assert out["6"]["reject_reason"] == "wrong_type"
    assert out["7"]["reject_reason"] == "invalid_json"
    assert out["8"]["accepted"] and json.loads(out["8"]["data"]) == [{}]


def test_explode_readings_types_and_rejects(spark):
    elems = [
        {"sensor_id": "a", "sensor_set_id": "s", "timestamp": "2026-03-07T10:00:05Z", "light_intensity": 1},
        {"sensor_id": "a", "timestamp": "2026-03-07 10:00:06", "light_intensity": "812.5"},
        {"sensor_id": "", "sensor_set_id": "s", "timestamp": "2026-03-07T10:00:07.123456+01:00", "light_intensity": -1},
        {"sensor_id": "a", "timestamp": "2026-03-07T10:00:08Z", "light_intensity": "n/a"},
        {"sensor_id": "a", "timestamp": "yesterday", "light_intensity": 3},
        {"sensor_id": "a", "timestamp": "2026-03-07T10:00:09Z", "status": "battery"},
        {"timestamp": "2026-03-07T10:00:09Z", "light_intensity": 3},
        5,
    ]
    df = messages(spark, [("m", json.dumps(elems), "2026-03-07T10:05:00Z")])
    got = rows(ing.explode_readings(df), "pos", "sensor_id", "sensor_set_id", "timestamp", "light_intensity")
    assert got == [
        (0, "a", "s", ts("2026-03-07T10:00:05Z"), 1.0),
        (1, "a", None, ts("2026-03-07T10:00:06Z"), 812.5),
        (2, "", "s", ts("2026-03-07T09:00:07.123456Z"), -1.0),
    ]
    reasons = rows(ing.reject_reasons(df), "sensor_id", "reason", "elements")
    expected = [(None, "not_object", 1), (None, "no_sensor", 1), ("a", "bad_light", 1), ("a", "bad_time", 1), ("a", "no_light", 1)]
    assert sorted(reasons, key=str) == sorted(expected, key=str)


def test_new_messages_cursor(spark):
    body = json.dumps([{"sensor_id": "a", "timestamp": "2026-03-07T10:00:00Z", "light_intensity": 1}])
    df = messages(spark, [("1", body, "2026-03-07T10:00:00Z"), ("2", body, "2026-03-07T11:00:00Z"), ("3", "[]", None)])
    target = ing.explode_readings(df.where(F.col("message_id") == "1"))
    assert [r["message_id"] for r in ing.new_messages(df, target).collect()] == ["2"]
    empty = target.limit(0)
    assert sorted(r["message_id"] for r in ing.new_messages(df, empty).collect()) == ["1", "2"]


def test_retain_raw_keeps_null_and_recent(spark):
    df = messages(spark, [("1", "[]", "2020-01-01T00:00:00Z"), ("2", "[]", "2026-03-07T00:00:00Z"), ("3", "[]", None)])
    kept = sorted(r["message_id"] for r in ing.retain_raw(df, "2026-03-10T00:00:00Z", 1825).collect())
    assert kept == ["2", "3"]


def test_redelivery_report(spark):
    df = messages(spark, [("1", "[]", "2026-03-07T00:00:00Z"), ("1", "[]", "2026-03-07T01:00:00Z"), ("1", "[]", "2026-03-07T01:00:00Z"), ("2", "[]", None)])
    got = rows(ing.redelivery_report(df))
    assert got == [("1", 3, 2, ts("2026-03-07T00:00:00Z"), ts("2026-03-07T01:00:00Z"))]


def test_sorted_elements_splits_in_one_pass(spark):
    elems = [{"sensor_id": "a", "timestamp": "2026-03-07T10:00:05Z", "light_intensity": 1}, {"sensor_id": "a", "status": "battery"}]
    df = messages(spark, [("1", json.dumps(elems), "2026-03-07T10:05:00Z"), ("2", "[]", None), ("3", "nope", None)])
    got = rows(ing.sorted_elements(df), "kind", "message_id", "pos", "reason")
    assert got == [("quarantine", "2", None, "empty_array"), ("quarantine", "3", None, "invalid_json"), ("reading", "1", 0, None), ("reject", "1", 1, "no_light")]
    assert rows(ing.sorted_elements(df).where("kind = 'reading'"), "message_id", "pos", "light_intensity") == rows(ing.explode_readings(df), "message_id", "pos", "light_intensity")


def test_readings_parse_each_body_once(spark):
    plan = ing.explode_readings(messages(spark, [("m", "[]", None)]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
