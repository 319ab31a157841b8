"""Streaming twins of the batch jobs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid import schemas as S
from luxgrid.functions import times as T
from luxgrid.operators import alerts as al
from luxgrid.operators import ingest as ing
from luxgrid.operators import minutes as mins
from luxgrid.operators import series as ser
from luxgrid.operators import state as st
from luxgrid.plans.ingest import REJECTS
from luxgrid.plans.state import BUCKETS
from luxgrid.session import ensure_utc, materialize
from luxgrid.sources.storage import AppendTable, CarriedTable, KeyedTable, read_or_empty

BUCKET = dt.timedelta(minutes=15)


def message_stream(spark: SparkSession, source_dir: str, max_files: int | None = 1) -> DataFrame:
    """Landed message files as a stream, oldest first; ``max_files`` files per micro-batch."""
    ensure_utc(spark)
    r = spark.readStream.schema(S.RAW_MESSAGES).option("recursiveFileLookup", "true")
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source_dir)


def _run(query) -> None:
    query.awaitTermination()


def _batch_id(bid: int) -> str:
    return f"b{bid:08d}"


# --- readings -------------------------------------------------------------

def stream_readings(spark: SparkSession, source_dir: str, out: str, checkpoint: str, max_files: int | None = 1) -> None:
    """Continuous unnesting: readings and rejects per micro-batch; the checkpoint replaces the time cursor."""
    readings = AppendTable(spark, os.path.join(out, "readings"), S.READINGS)
    rejects = AppendTable(spark, os.path.join(out, "rejects"), REJECTS)

    def each(batch: DataFrame, bid: int) -> None:
        elements = materialize(ing.sorted_elements(batch), "elements")
        rejects.append(elements.where("kind = 'reject' AND reason IS NOT NULL"), _batch_id(bid))
        readings.append(elements.where("kind = 'reading'"), _batch_id(bid))

    q = message_stream(spark, source_dir, max_files).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    _run(q.trigger(availableNow=True).start())


# --- minutes and series ---------------------------------------------------

def run_after(landed: dt.datetime) -> dt.datetime:
    """The scheduled run that is the first to see a landing: the end of its quarter hour, which belongs to it."""
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return epoch - (epoch - landed) // BUCKET * BUCKET


def _span(rows: DataFrame, column: str) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Smallest and largest time of a column, or two nulls."""
    lo, hi = rows.agg(F.unix_micros(F.min(column)), F.unix_micros(F.max(column))).first()
    return (None, None) if lo is None else (T.from_micros(lo), T.from_micros(hi))


OPEN_READINGS = S.extend(S.READINGS, ("run", S.TimestampType()))


def stream_minutes(spark: SparkSession, source_dir: str, out: str, checkpoint: str, export_series: bool = False, max_files: int | None = 1) -> None:
    """Per-minute merges on the 15-minute schedule of landing time, one micro-batch at a time.

    Each micro-batch applies every scheduled run up to the end of its last
    interval, with per-sensor cursors; no global event-time watermark is used.
    It reads its own messages and the few readings per sensor that the one before
    has left, so its work does not grow with history.  The last run before it is
    repeated, in case its interval was split.  With ``export_series`` a table with
    one row per sensor and quarter hour holds the minutes of each; the new ones
    are put in their places there, the touched rows averaged and upserted by
    doc_id, and the export cursor is stored after the documents.
    """
    ensure_utc(spark)
    carried = CarriedTable(spark, os.path.join(out, "_open_readings"), OPEN_READINGS)
    minutes = KeyedTable(spark, os.path.join(out, "minutes"), S.MINUTES, mins.MINUTE_KEYS, F.to_date("observation_minute"))
    serving = KeyedTable(spark, os.path.join(out, "series"), S.SERIES, ["doc_id"], F.to_date("observation_minute"))
    quarters = KeyedTable(spark, os.path.join(out, "_quarters"), S.QUARTERS, ["sensor_id", "quarter"], F.to_date("quarter"))
    cursors_path = os.path.join(out, "export_cursors")

    def each(batch: DataFrame, bid: int) -> None:
        rid = _batch_id(bid)
        before = carried.before(bid)
        first, last = _span(batch, "ingestion_time")
        if last is None:
            carried.leave(before, bid)
            return
        new = ing.explode_readings(batch.where(F.col("ingestion_time").isNotNull()))
        readings = materialize(before.select(*S.READINGS.fieldNames()).unionByName(new.select(*S.READINGS.fieldNames())), "open-readings")
        _, repeated = _span(before, "run")
        prev = repeated - BUCKET if repeated else None
        run, runs = repeated or run_after(first), []
        while run <= max(run_after(last), repeated or run_after(last)):
            runs.append(run)
            run += BUCKET
        merged = mins.merge_minutes_runs(readings, runs, prev)
        if export_series:
            merged = materialize(merged, "merged-minutes")
        minutes.upsert(merged, rid)
        if export_series:
            _export_touched(quarters, serving, cursors_path, rid, merged, runs[-1])
        kept = mins.readings_to_keep(readings, runs[-1], runs[-1] - BUCKET)
        carried.leave(kept.withColumn("run", T.lit_ts(runs[-1])), bid)

    q = message_stream(spark, source_dir, max_files).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    _run(q.trigger(availableNow=True).start())


def _export_touched(quarters: KeyedTable, serving: KeyedTable, cursors_path: str, rid: str, new: DataFrame, now) -> None:
    """Correct the quarter hours that the ``new`` minutes belong to, serve their means, then store the cursor."""
    spark = new.sparkSession
    rows = materialize(ser.quarter_rows(new), "new-quarters")
    touched = materialize(ser.corrected_quarters(quarters.read_beside(rows), rows), "touched-quarters")
    quarters.upsert(touched, rid)
    page = materialize(ser.rollup_15min(ser.quarter_minutes(touched)), "export-page")
    if page.isEmpty():
        return
    serving.upsert(ser.series_documents(page, by_update=True), rid)
    cursors = read_or_empty(spark, cursors_path, S.EXPORT_CURSORS)
    moved = ser.advance_cursor(cursors, "sensor_readings", ser.with_series_doc_id(page), F.col("max_last_updated"), F.col("doc_id"), [F.col("max_last_updated"), F.col("doc_id")], now)
    materialize(moved, "export-cursors").write.mode("overwrite").parquet(cursors_path)


def stream_series(spark: SparkSession, source_dir: str, out: str, checkpoint: str, max_files: int | None = 1) -> None:
    """:func:`stream_minutes` followed, batch by batch, by the 15-minute export."""
    stream_minutes(spark, source_dir, out, checkpoint, export_series=True, max_files=max_files)


# --- state ----------------------------------------------------------------

LATEST_COLUMNS = [
    "sensor_id", "sensor_set_id", "timestamp", "last_seen",
    "light_intensity", "light_intensity_timestamp", "battery_percent", "battery_percent_timestamp",
    "wifi_dbm", "wifi_dbm_timestamp", "chip_temp_f", "chip_temp_f_timestamp", "status", "status_timestamp",
]


def stream_latest_state(spark: SparkSession, source_dir: str, out: str, checkpoint: str, enabled: bool = True, max_files: int | None = 1) -> None:
    """History and latest state, upserted from telemetry that each micro-batch parses once.

    Latest state comes from a micro-batch's telemetry and the few rows per sensor
    that the one before has left.  They keep their arrival order, so the result
    equals the batch result whatever the micro-batch boundaries.  ``enabled=False``
    starts nothing, leaving status routing unaffected.
    """
    if not enabled:
        return
    ensure_utc(spark)
    history = KeyedTable(spark, os.path.join(out, "history"), _history_schema(), ["sensor_id", "timestamp"], F.to_date("timestamp"))

    carried = CarriedTable(spark, os.path.join(out, "_last_telemetry"), _telemetry_schema())
    state = st.latest_state(carried.before(0)).select(*LATEST_COLUMNS)
    latest = KeyedTable(spark, os.path.join(out, "latest"), state.schema, ["sensor_id"], F.pmod(F.xxhash64("sensor_id"), F.lit(BUCKETS)), "integer")
    columns = _telemetry_schema().fieldNames()

    def each(batch: DataFrame, bid: int) -> None:
        ok = materialize(st.message_telemetry(batch).where("outcome = 'ok'").select(*columns), "telemetry")
        history.upsert(st.upsert_history(ok), _batch_id(bid))
        carried.leave(st.last_rows(carried.before(bid).unionByName(ok)), bid)
        latest.upsert(st.latest_state(carried.before(bid + 1)).select(*LATEST_COLUMNS), _batch_id(bid))

    q = message_stream(spark, source_dir, max_files).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    _run(q.trigger(availableNow=True).start())


def _history_schema():
    fields = [("sensor_id", S.StringType()), ("timestamp", S.TimestampType()), ("sensor_set_id", S.StringType()), ("ingestion_time", S.TimestampType())]
    return S._s(*fields, *S.TELEMETRY_FIELDS)


# --- alerts and metrics ----------------------------------------------------

def stream_alerts_and_metrics(spark: SparkSession, source_dir: str, out: str, checkpoint: str, max_files: int | None = 1) -> None:
    """Notification outbox and 60-second ping metrics per micro-batch.

    A message's elements always arrive in one micro-batch, so its ping
    summary is exact per batch; window counts are added into a keyed metrics
    table, and a replayed batch is skipped by its run mark.
    """
    ensure_utc(spark)
    outbox = AppendTable(spark, os.path.join(out, "outbox"), _outbox_schema())
    metrics = KeyedTable(
        spark, os.path.join(out, "metrics"),
        S._s(("window_start", S.TimestampType()), ("sensor_set_id", S.StringType()), ("sensor_id", S.StringType()), ("data_points", S.LongType()), ("messages", S.LongType())),
        ["window_start", "sensor_set_id", "sensor_id"], F.to_date("window_start"),
    )
    keys = ["window_start", "sensor_set_id", "sensor_id"]

    def each(batch: DataFrame, bid: int) -> None:
        rid = _batch_id(bid)
        c = al.classify_status(st.message_values(batch)).persist()
        outbox.append(al.notification_rows(c), rid)
        counts = al.data_point_counts(al.ping_summary(c, st.landing_counts(batch)))
        current = metrics.read()
        touched = current.join(counts.select(*keys), [current[k].eqNullSafe(counts[k]) for k in keys], "left_semi")
        summed = touched.unionByName(counts).groupBy(*keys).agg(F.sum("data_points").alias("data_points"), F.sum("messages").alias("messages"))
        metrics.upsert(summed, rid)
        c.unpersist()

    q = message_stream(spark, source_dir, max_files).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    _run(q.trigger(availableNow=True).start())


def _outbox_schema():
    return S._s(*[(c, S.StringType()) for c in ("message_id",)], ("ingestion_time", S.TimestampType()), ("pos", S.IntegerType()),
                *[(c, S.StringType()) for c in ("channel", "kind", "sensor_id", "sensor_set_id", "title", "body")])


def stream_outages(spark: SparkSession, source_dir: str, out: str, checkpoint: str, gap_seconds: int = 900, max_files: int | None = 1) -> None:
    """One alert per silence longer than ``gap_seconds`` after a ping.

    The zero-delay watermark follows every landed message (any site, any
    content), and pings are grouped into session windows on landing time; a
    session closes, and its alert is appended once, when the
    watermark passes its last ping plus the gap.  A gap of exactly
    ``gap_seconds`` stays inside one session.
    """
    ensure_utc(spark)
    landed = message_stream(spark, source_dir, max_files).withWatermark("ingestion_time", "0 seconds")
    c = al.classify_status(st.message_values(landed))
    pings = c.where(
        (F.col("kind") == "ping") & F.col("ingestion_time").isNotNull() & ~F.col("sensor_set_id").eqNullSafe(F.lit(al.DEMO_SITE))
    ).select("sensor_set_id", "sensor_id", "ingestion_time")
    sessions = (
        pings.groupBy("sensor_set_id", "sensor_id", F.session_window("ingestion_time", f"{gap_seconds} seconds").alias("s"))
        .agg(F.max("ingestion_time").alias("last_ping"))
        .select("sensor_set_id", "sensor_id", "last_ping", F.col("s.end").alias("alert_at"))
    )
    alerts = AppendTable(spark, os.path.join(out, "alerts"), S._s(("sensor_set_id", S.StringType()), ("sensor_id", S.StringType()), ("last_ping", S.TimestampType()), ("alert_at", S.TimestampType())))

    def each(batch: DataFrame, bid: int) -> None:
        alerts.append(batch, _batch_id(bid))

    q = sessions.writeStream.outputMode("append").foreachBatch(each).option("checkpointLocation", checkpoint)
    _run(q.trigger(availableNow=True).start())


# --- change feed -----------------------------------------------------------

def stream_changes(spark: SparkSession, source_dir: str, out: str, checkpoint: str, step_seconds: int = 60, max_files: int | None = 1) -> None:
    """Append a site's whole latest-state snapshot for every interval end at which it changed.

    A micro-batch reads its own messages and the few telemetry rows per sensor
    that the one before has left, so its work does not grow with history.  The
    interval in which the last one ended is computed again, in case it was split
    over landing files, and its rows are replaced.
    """
    ensure_utc(spark)
    carried = CarriedTable(spark, os.path.join(out, "_last_telemetry"), S.extend(_telemetry_schema(), ("until", S.TimestampType())))
    changes = KeyedTable(spark, os.path.join(out, "changes"), S._s(("batch_end", S.TimestampType()), ("sensor_set_id", S.StringType()), ("sensor_id", S.StringType()), ("last_seen", S.TimestampType()), ("light_intensity", S.DoubleType())), ["batch_end"], F.to_date("batch_end"))
    step = dt.timedelta(seconds=step_seconds)

    def each(batch: DataFrame, bid: int) -> None:
        before = carried.before(bid)
        first, last = _span(batch, "ingestion_time")
        if last is None:
            carried.leave(before, bid)
            return
        ok = st.message_telemetry(batch, latest=["light_intensity"]).where((F.col("outcome") == "ok") & F.col("ingestion_time").isNotNull())
        columns = _telemetry_schema().fieldNames()
        telemetry = materialize(before.select(*columns).unionByName(ok.select(*columns)), "open-telemetry")
        _, until = _span(before, "until")
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        ends = max(epoch + ((last - epoch) // step + 1) * step, until or last)
        feed = st.change_feed(telemetry, step_seconds)
        changes.upsert(feed if until is None else feed.where(F.col("batch_end") >= T.lit_ts(until)), _batch_id(bid))
        carried.leave(st.telemetry_to_keep(telemetry, ends - step).withColumn("until", T.lit_ts(ends)), bid)

    q = message_stream(spark, source_dir, max_files).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    _run(q.trigger(availableNow=True).start())


def _telemetry_schema():
    return S._s(("message_id", S.StringType()), ("ingestion_time", S.TimestampType()), ("pos", S.IntegerType()),
                ("sensor_id", S.StringType()), ("sensor_set_id", S.StringType()), ("timestamp", S.TimestampType()), *S.TELEMETRY_FIELDS)


# --- wall-clock outage timeouts ---------------------------------------------

TIMEOUT_ALERTS = "sensor_set_id string, sensor_id string, last_ping timestamp, alerted_at timestamp"
TIMEOUT_STATE = "last_ping timestamp"


def _silence_timer(timeout_ms: int):
    def on_group(key, batches, state):
        import pandas as pd

        if state.hasTimedOut:
            (last,) = state.get
            state.remove()
            yield pd.DataFrame({
                "sensor_set_id": [key[0]], "sensor_id": [key[1]], "last_ping": [last], "alerted_at": [pd.Timestamp.now(tz="UTC")],
            })
            return
        newest = None
        for pdf in batches:
            m = pdf["ingestion_time"].max()
            newest = m if newest is None or m > newest else newest
        if state.exists:
            (prev,) = state.get
            newest = prev if newest is None or (prev is not None and prev > newest) else newest
        state.update((newest,))
        state.setTimeoutDuration(timeout_ms)
        yield pd.DataFrame({"sensor_set_id": [], "sensor_id": [], "last_ping": [], "alerted_at": []})

    return on_group


def stream_outage_timeouts(spark: SparkSession, source_dir: str, out: str, checkpoint: str, timeout_seconds: float = 900, run_seconds: float | None = None, max_files: int | None = 1) -> None:
    """Alert on a sensor once no ping has arrived for ``timeout_seconds`` of wall-clock time.

    Each (site, sensor) keeps its last ping in state with a processing-time
    timeout, so an alert fires even when no data arrives from any sensor,
    which a data-driven watermark cannot do.  The query runs with a
    processing-time trigger for ``run_seconds`` after the input is consumed
    (until stopped when None).
    """
    import time

    ensure_utc(spark)
    c = al.classify_status(st.message_values(message_stream(spark, source_dir, max_files)))
    pings = c.where(
        (F.col("kind") == "ping") & F.col("ingestion_time").isNotNull() & ~F.col("sensor_set_id").eqNullSafe(F.lit(al.DEMO_SITE))
    ).select("sensor_set_id", "sensor_id", "ingestion_time")
    alerts = pings.groupBy("sensor_set_id", "sensor_id").applyInPandasWithState(
        _silence_timer(int(timeout_seconds * 1000)), TIMEOUT_ALERTS, TIMEOUT_STATE, "append", "ProcessingTimeTimeout"
    )
    sink = AppendTable(spark, os.path.join(out, "alerts"), S._s(("sensor_set_id", S.StringType()), ("sensor_id", S.StringType()), ("last_ping", S.TimestampType()), ("alerted_at", S.TimestampType())))

    def each(batch: DataFrame, bid: int) -> None:
        sink.append(batch, _batch_id(bid))

    q = alerts.writeStream.outputMode("append").foreachBatch(each).option("checkpointLocation", checkpoint).trigger(processingTime="1 second").start()
    # Timeouts keep no-data batches running, so wait for the input to be consumed instead of for idleness.
    while q.isActive:
        p = q.lastProgress
        if p is not None and p["numInputRows"] == 0 and not q.status["isDataAvailable"]:
            break
        time.sleep(0.5)
    if run_seconds is None:
        q.awaitTermination()
        return
    time.sleep(run_seconds)
    q.stop()
