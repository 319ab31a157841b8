"""Jobs that add one day's landings at a time against the same tables built at once, with stops in between."""

import json
import os

import pytest
from pyspark.sql import functions as F

from helpers import messages, rows
from luxgrid.operators import series as ser
from luxgrid.plans import daily_runs as jobs
from luxgrid.plans import defaults, series
from luxgrid.sources import storage, tables


def element(sensor, site, time, light):
    return json.dumps({"sensor_id": sensor, "sensor_set_id": site, "timestamp": f"2026-03-{time}Z", "light_intensity": light})


@pytest.fixture(scope="module")
def landed(spark):
    """Made-up landings: one without a time, then a day, then one with a late reading, a repeat and a moved sensor."""
    return messages(spark, [
        ("n", element("a", "s", "07T12:00:30", 5), None),
        ("1", element("a", "s", "07T12:16:30", 10), "2026-03-07T13:00:00Z"),
        ("2", element("b", "v", "07T12:16:30", 20), "2026-03-07T13:00:00Z"),
        ("3", element("c", "t", "07T12:16:30", 7), "2026-03-07T13:00:00Z"),
        ("x", "{no json", "2026-03-07T13:00:00Z"),
        ("4", element("a", "s", "07T12:16:05", 90), "2026-03-08T01:00:00Z"),
        ("5", element("c", "u", "07T12:16:01", 7), "2026-03-08T01:00:00Z"),
        ("2", element("b", "v", "07T12:16:30", 20), "2026-03-08T01:00:00Z"),
        ("6", element("a", "u", "08T00:10:00", 40), "2026-03-08T01:00:00Z"),
    ])


@pytest.fixture(scope="module")
def sites(spark):
    return spark.createDataFrame([("s", "America/Chicago"), ("t", None), ("u", ""), ("v", "UTC")], "sensor_set_id string, timezone string")


@pytest.fixture(scope="module")
def site_days(spark, landed, sites, tmp_path_factory):
    """The folder of an uninterrupted job and what it returned."""
    path = str(tmp_path_factory.mktemp("site-days"))
    return path, rows(jobs.refresh_site_days_job(spark, landed, sites, path))


def test_site_days_follow_late_readings_and_moves(spark, landed, site_days):
    path, got = site_days
    assert [(r[0], str(r[1])[-2:], *r[2:5], str(r[5])[-2:]) for r in got] == [
        ("s", "07", 2, 1, 23.75, "08"), ("u", "07", 1, 1, 1.75, "08"), ("u", "08", 1, 1, 10.0, "08"), ("v", "07", 1, 1, 5.0, "07"),
    ]
    table = series.series_table(spark, os.path.join(path, "series"))
    served = table.read()
    assert rows(served) == rows(series.series_from_messages(landed, defaults.NOW).select(*served.columns))
    last = served.where("observation_minute >= '2026-03-08'")
    assert table.read_beside(last).count() == 1 < served.count()


def test_site_days_equal_those_of_one_build(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    landed, sites = tables.device_messages(spark, folder), tables.sites(spark, folder)
    got = jobs.refresh_site_days_job(spark, landed, sites, str(tmp_path)).drop("changed_on")
    whole = ser.local_day_series(series.series_from_messages(landed, defaults.NOW), sites).groupBy("sensor_set_id", "local_day")
    assert rows(got) == rows(whole.agg(F.count(F.lit(1)), F.count_distinct("sensor_id"), F.sum(F.col("smoothed_light_intensity") * 0.25)))


class Stopped(Exception):
    pass


def stop_after(monkeypatch, table):
    """Stop the run of the last day once it has updated ``table``."""
    real = storage.KeyedTable.upsert

    def upsert(self, new, run):
        real(self, new, run)
        if run == "day-of-2026-03-08" and self.path.endswith(table):
            raise Stopped

    monkeypatch.setattr(storage.KeyedTable, "upsert", upsert)


def test_site_days_after_a_stop(spark, landed, sites, site_days, tmp_path, monkeypatch):
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        stop_after(patched, "series")
        jobs.refresh_site_days_job(spark, landed, sites, str(tmp_path))
    assert rows(jobs.refresh_site_days_job(spark, landed, sites, str(tmp_path))) == site_days[1]
