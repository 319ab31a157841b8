import datetime as dt

from pyspark.sql import functions as F

from helpers import rows, ts
from luxgrid import schemas as S
from luxgrid.operators import series as ser
from luxgrid.operators.tables import upsert


def _minutes(spark, items, updated="2026-03-07T12:00:00Z"):
    data = [(ts(m), sid, float(v), site, ts(updated)) for m, sid, v, site in items]
    return spark.createDataFrame(data, S.MINUTES)


def test_rollup_rounds_half_to_even(spark):
    m = _minutes(spark, [("2026-03-07T10:00:00Z", "a", 100, "s"), ("2026-03-07T10:01:00Z", "a", 101, "s"),
                         ("2026-03-07T10:15:00Z", "a", 101, "s"), ("2026-03-07T10:16:00Z", "a", 102, "s")])
    got = rows(ser.rollup_15min(m), "observation_minute", "smoothed_light_intensity")
    assert got == [(ts("2026-03-07T10:00:00Z"), 100), (ts("2026-03-07T10:15:00Z"), 102)]


def test_moved_sensor_keeps_greater_site_per_document(spark):
    m = _minutes(spark, [("2026-03-07T10:00:00Z", "a", 10, "s1"), ("2026-03-07T10:01:00Z", "a", 20, "s2"), ("2026-03-07T10:02:00Z", "a", 30, None)])
    docs = ser.series_documents(ser.rollup_15min(m)).collect()
    assert [(d["doc_id"], d["sensor_set_id"], d["smoothed_light_intensity"]) for d in docs] == [("a_2026-03-07T10:00:00+00:00", "s2", 20)]


def test_paging_with_full_key_loses_no_tied_group(spark):
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    items = [((base + dt.timedelta(minutes=15 * i)).isoformat(), "a", i, "x") for i in range(501)]
    groups = ser.rollup_15min(_minutes(spark, items)).cache()
    seen, cursor, pages = [], None, 0
    while True:
        page = ser.series_page(groups, cursor, 500).collect()
        if not page:
            break
        pages += 1
        seen += [r["doc_id"] for r in page]
        last = page[-1]
        cursor = {k: last[k] for k in ("sensor_id", "sensor_set_id")}
        # collected times come without a zone, in the local one
        cursor |= {k: last[k].astimezone(dt.timezone.utc) for k in ("max_last_updated", "observation_minute")}
    assert pages == 2 and len(seen) == len(set(seen)) == groups.count()
    numbered = ser.series_export_pages(groups, 500)
    assert numbered.where("page_no = 0").count() == 500 and numbered.where("page_no = 1").count() == groups.count() - 500


def test_upsert_is_idempotent_and_cursor_ignores_empty_pages(spark):
    target = spark.createDataFrame([("d1", "a", ts("2026-03-07T10:00:00Z"), 1, "s")], S.SERIES)
    page = spark.createDataFrame([("d1", "a", ts("2026-03-07T10:00:00Z"), 5, "s"), ("d2", "b", ts("2026-03-07T10:00:00Z"), 7, "s")], S.SERIES)
    once = ser.publish_documents(target, page)
    assert rows(once) == rows(ser.publish_documents(once, page))
    cursors = spark.createDataFrame([("sensor_readings", ts("2025-07-07T12:00:00Z"), "k", 3, ts("2025-07-07T12:00:00Z"))], S.EXPORT_CURSORS)
    groups = spark.createDataFrame(
        [("a", ts("2025-07-07T13:00:00Z"), "s", 100, ts("2025-07-07T13:15:00Z")), ("a", ts("2025-07-07T13:15:00Z"), "s", 102, ts("2025-07-07T13:30:00Z"))],
        "sensor_id string, observation_minute timestamp, sensor_set_id string, smoothed_light_intensity bigint, max_last_updated timestamp",
    )
    page = ser.series_page(groups, None, 500)
    moved = ser.advance_cursor(cursors, "sensor_readings", page, F.col("max_last_updated"), F.col("doc_id"), ser.page_order(), "2025-07-07T14:00:00Z").collect()[0]
    assert moved["cursor"].astimezone(dt.timezone.utc) == ts("2025-07-07T13:30:00Z") and moved["rows_processed"] == 2
    same = ser.advance_cursor(cursors, "sensor_readings", page.limit(0), F.col("max_last_updated"), F.col("doc_id"), ser.page_order(), "2025-07-07T14:00:00Z")
    assert rows(same) == rows(cursors)
    assert rows(upsert(cursors, cursors, ["export_name"])) == rows(cursors)


def test_quarter_rows_take_new_minutes_in_the_place_of_old_ones(spark):
    first = _minutes(spark, [("2026-03-07T10:00:00Z", "a", 10, "s1"), ("2026-03-07T10:01:00Z", "a", 20, "s1"), ("2026-03-07T10:14:00Z", None, 5, None), ("2026-03-07T10:15:00Z", "a", 7, "s1")])
    # one minute is replaced by another site's, one is added
    later = _minutes(spark, [("2026-03-07T10:01:00Z", "a", 50, "s2"), ("2026-03-07T10:02:00Z", "a", 40, "s1"), ("2026-03-07T10:13:00Z", None, 7, None)], updated="2026-03-07T12:15:00Z")
    touched = ser.corrected_quarters(ser.quarter_rows(first), ser.quarter_rows(later))
    whole = upsert(first, later, ["sensor_id", "observation_minute"])
    columns = ["sensor_id", "observation_minute", "sensor_set_id", "smoothed_light_intensity", "max_last_updated"]
    groups = ser.rollup_15min(ser.quarter_minutes(touched))
    assert sorted(map(str, groups.select(columns).collect())) == sorted(map(str, ser.rollup_15min(whole, since=ts("2026-03-07T12:00:00Z")).select(columns).collect()))
    assert sorted(r[0] for r in groups.select("smoothed_light_intensity").collect()) == [6, 25, 50]
    again = ser.corrected_quarters(touched, ser.quarter_rows(later))
    assert ser.quarter_minutes(again).exceptAll(ser.quarter_minutes(touched)).isEmpty()
