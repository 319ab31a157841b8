"""Telemetry typing, reading history and per-sensor latest state."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from luxgrid.functions import jsonv as J
from luxgrid.functions import times as T
from luxgrid.operators.ingest import arrival_order
from luxgrid.operators.tables import computed_once, last_by
from luxgrid.schemas import TELEMETRY_FIELDS

NUMBER_FIELDS = ("light_intensity", "battery_voltage", "chip_temp_c", "chip_temp_f")
INTEGER_FIELDS = ("battery_percent", "wifi_dbm")
TEXT_FIELDS = ("sensor_set_id", "status", "commit_sha", "commit_timestamp")
FIELD_NAMES = tuple(n for n, _ in TELEMETRY_FIELDS)
#: Days from 1970 to the end of the year 9999, the last that timestamps show.
LAST_DAY = 2_932_897
HISTORY_COLUMNS = ["sensor_id", "timestamp", "sensor_set_id", "ingestion_time", *FIELD_NAMES]


def _elements() -> Column:
    """The elements of a parsed array, or any other value alone; null, which gives no row, for text that does not parse."""
    v = F.col("_v")
    return F.when(F.col("_k") == "[", J.elements(v)).when(v.isNotNull(), F.array(v))


def decoded_bodies(envelopes: DataFrame) -> DataFrame:
    """The body text of each envelope as ``data``; null when the payload is no base64 of UTF-8 text."""
    raw = F.try_to_binary(F.col("payload"), F.lit("base64"))
    return envelopes.select("message_id", "ingestion_time", F.try_validate_utf8(raw.cast("string")).alias("data"))


def decode_envelope_values(envelopes: DataFrame) -> DataFrame:
    """Broker envelopes (base64 of UTF-8 JSON) to one VARIANT element per row.

    An array payload gives one row per element; any other JSON value (null
    included) gives one row at pos 0; an undecodable payload gives none.
    """
    return message_values(decoded_bodies(envelopes))


def decode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Decoded elements as JSON text: message_id, ingestion_time, pos, element."""
    return decode_envelope_values(envelopes).select("message_id", "ingestion_time", "pos", F.to_json("e").alias("element"))


def decodable_messages(envelopes: DataFrame) -> DataFrame:
    """Distinct message ids whose payload decodes and parses."""
    return parseable_messages(decoded_bodies(envelopes))


#: How the fields of an element are read; integers are narrowed afterwards.
ELEMENT_TYPES = {
    "sensor_id": "string",
    "timestamp": "string",
    **dict.fromkeys(NUMBER_FIELDS, "double"),
    **dict.fromkeys(INTEGER_FIELDS, "bigint"),
    **dict.fromkeys(TEXT_FIELDS, "string"),
}


def _any_wrong(values: list[Column], right: Callable[[Column], Column]) -> Column:
    """Whether one of the JSON values is given, not null, and not of the ``right`` type."""
    return F.exists(F.array(*values), lambda x: x.isNotNull() & ~J.is_json_null(x) & ~right(x))


def _checked(given: Column) -> Column:
    """One element's JSON values as SQL values, with 'skipped' or 'error' as its fault if one is missing or of the wrong type."""
    x = {name: given[name] for name in ELEMENT_TYPES}
    skipped = given.isNull() | F.exists(F.array(x["sensor_id"], x["timestamp"]), J.is_falsy)
    checks = ((("timestamp",), J.is_text), (NUMBER_FIELDS, J.is_number), (INTEGER_FIELDS, J.is_integer), (TEXT_FIELDS, J.is_text))
    wrong = reduce(or_, [_any_wrong([x[name] for name in group], right) for group, right in checks])
    fault = F.when(skipped, F.lit("skipped")).when(wrong, F.lit("error"))
    values = [J.any_text(x[n]).alias(n) if n == "sensor_id" else F.try_variant_get(x[n], "$", t).alias(n) for n, t in ELEMENT_TYPES.items()]
    return F.struct(F.struct(*values).alias("values"), fault.alias("fault"))


def _judged(elements: DataFrame) -> DataFrame:
    """Telemetry rows of elements that :func:`_checked` has read into ``_t``."""
    ids = ["message_id", "ingestion_time", "pos"]
    x = F.col("_t.values")
    blank = lambda name: F.coalesce(x[name], F.lit("")) == ""
    timed = elements.select(*ids, "_t", T.parse_iso(x["timestamp"]).alias("_time"))
    missing = F.when(blank("sensor_id") | blank("timestamp"), F.lit("skipped")).when(F.col("_time").isNull(), F.lit("error"))
    judged = timed.select("*", F.coalesce(F.col("_t.fault"), missing, F.lit("ok")).alias("outcome"))
    typed = {"sensor_id": x["sensor_id"], "sensor_set_id": x["sensor_set_id"], "timestamp": F.col("_time")}
    for name, dtype in TELEMETRY_FIELDS:
        typed[name] = x[name].try_cast(dtype) if name in INTEGER_FIELDS else x[name]
    ok = F.col("outcome") == "ok"
    return computed_once(judged, ids, ["outcome", *[F.when(ok, c).alias(n) for n, c in typed.items()]])


def parse_telemetry(elements: DataFrame) -> DataFrame:
    """Type the nine telemetry fields of each element and mark it ok, skipped or error."""
    given = F.array(J.fields(F.col("e"), list(ELEMENT_TYPES)))
    return _judged(elements.select("message_id", "ingestion_time", "pos", F.explode(F.transform(given, _checked)).alias("_t")))


def _first_that_matters(elements: Column, fields: Sequence[str]) -> Column:
    """Index of the first of the elements that :func:`_checked` has read on which its sensor's latest state can depend.

    That is the last one if all are of one sensor and it gives every field that any of them gives, else the first one.
    """
    types, all_, last = dict(TELEMETRY_FIELDS), elements["values"], F.try_element_at(elements, F.lit(-1))
    x = last["values"]
    given = {name: (x[name].try_cast(types[name]) if name in INTEGER_FIELDS else x[name]).isNotNull() for name in fields}
    given["sensor_set_id"] = x["sensor_set_id"] != ""
    valid = last["fault"].isNull() & (x["sensor_id"] != "") & T.parse_iso(x["timestamp"]).isNotNull()
    covered = [F.coalesce(there, F.lit(False)) | F.forall(all_[name], lambda v: v.isNull()) for name, there in given.items()]
    alone = F.forall(all_["sensor_id"], lambda v: v == x["sensor_id"])
    return F.when(reduce(and_, [valid, *covered, alone]), F.size(elements) - 1).otherwise(F.lit(0))


def message_telemetry(messages: DataFrame, latest: Sequence[str] | None = None, given: str | None = None) -> DataFrame:
    """:func:`parse_telemetry` of all elements of landed bodies, read body by body.

    A body whose fields all have their types is read as rows of those types at
    once; only in other bodies is every value looked at.

    With ``latest``, elements are left out that can't matter to the latest site and
    values of these fields, as the last element of their body replaces them.  Most
    bodies then give one row, so little is left to sort by sensor.  With ``given``,
    elements without a value of that field are left out before they are typed.
    """
    v = J.parse(F.col("data"))
    parsed = messages.select("message_id", "ingestion_time", "data", v.alias("_v"), J.first_char(F.col("data")).alias("_k"))
    typed = F.transform(J.typed_elements(F.col("data"), ELEMENT_TYPES), lambda x: F.struct(x.alias("values"), F.lit(None).cast("string").alias("fault")))
    others = F.transform(_elements(), lambda e: J.fields(e, list(ELEMENT_TYPES)))
    read = F.when(J.all_typed(F.col("_v"), ELEMENT_TYPES), typed).otherwise(F.transform(others, _checked))
    if latest is None:
        rows = parsed.select("message_id", "ingestion_time", F.posexplode(read).alias("pos", "_t"))
        return _judged(rows if given is None else rows.where(F.col("_t.values")[given].isNotNull()))
    whole = parsed.select("message_id", "ingestion_time", read.alias("_all"))
    cut = whole.select("*", _first_that_matters(F.col("_all"), latest).alias("_from"))
    rows = cut.select("message_id", "ingestion_time", "_from", F.posexplode(F.slice("_all", F.col("_from") + 1, F.size("_all"))).alias("_n", "_t"))
    return _judged(rows.withColumn("pos", F.col("_from") + F.col("_n")))


def telemetry_columns() -> list[str]:
    return ["message_id", "ingestion_time", "pos", "outcome", "sensor_id", "sensor_set_id", "timestamp", *FIELD_NAMES]


def ingest_outcomes(telemetry: DataFrame, messages: DataFrame) -> DataFrame:
    """Per decodable message id: ok, error and skipped element counts, each delivery counted once.

    ``messages`` holds the decodable message ids, so a payload of [] still
    gives a row of zeros.
    """
    # numbers, unlike texts, are kept in a hash table, so that no element has to be sorted
    code = F.when(F.col("outcome") == "ok", 0).when(F.col("outcome") == "error", 1).otherwise(2)
    once = telemetry.groupBy("message_id", "pos").agg(F.min(code).alias("_code"))
    counts = once.groupBy("message_id").agg(
        F.count_if(F.col("_code") == 0).alias("success_count"),
        F.count_if(F.col("_code") == 1).alias("error_count"),
        F.count_if(F.col("_code") == 2).alias("skipped_count"),
    )
    out = messages.select("message_id").distinct().join(counts, "message_id", "left")
    return out.select("message_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("success_count", "error_count", "skipped_count")])


def upsert_history(telemetry_ok: DataFrame) -> DataFrame:
    """One row per (sensor_id, timestamp), whole row from the last arrival (nulls included)."""
    rows = telemetry_ok.select("message_id", "pos", *HISTORY_COLUMNS)
    return last_by(rows, ["sensor_id", "timestamp"], arrival_order()).select(*HISTORY_COLUMNS)


def merge_history(history: DataFrame, telemetry_ok: DataFrame) -> DataFrame:
    """Merge newly arrived rows into an existing history table; later arrivals win."""
    old = history.select(F.lit(None).cast("string").alias("message_id"), F.lit(-1).alias("pos"), *HISTORY_COLUMNS)
    new = telemetry_ok.select("message_id", "pos", *HISTORY_COLUMNS)
    order = [F.lit(0).alias("_gen"), *arrival_order()]
    both = old.withColumn("_gen", F.lit(0)).unionByName(new.withColumn("_gen", F.lit(1)))
    order = [F.col("_gen"), *arrival_order()]
    return last_by(both, ["sensor_id", "timestamp"], order).select(*HISTORY_COLUMNS)


def merge_latest(current: DataFrame, new: DataFrame) -> DataFrame:
    """Latest state of the sensors in ``new``, state of later arrivals; a field without a new value keeps its current one."""
    old = current.select(*[F.col(c).alias(f"_{c}") for c in current.columns])
    both = new.join(old, F.col("sensor_id") == F.col("_sensor_id"), "left")
    keep = {"sensor_set_id": F.coalesce(F.nullif("sensor_set_id", F.lit("")), "_sensor_set_id", "sensor_set_id")}
    for name in FIELD_NAMES:
        given = F.col(f"{name}_timestamp").isNotNull()
        for c in (name, f"{name}_timestamp"):
            keep[c] = F.when(given, F.col(c)).otherwise(F.col(f"_{c}"))
    return both.select(*[keep.get(c, F.col(c)).alias(c) for c in new.columns])


def latest_state(telemetry_ok: DataFrame, order: str = "arrival") -> DataFrame:
    """Per sensor: each field's last non-null value by arrival and that reading's event time.

    ``timestamp`` and ``last_seen`` come from the last arrival and the site is
    the last non-empty one.  With ``order='event'`` the event time decides
    instead of arrival, so a late reading cannot overwrite a newer one.
    """
    arrival = arrival_order()
    if order == "event":
        arrival = [F.col("timestamp"), *arrival]
    key = F.struct(*arrival)
    aggs = [
        F.max_by(F.struct(F.col("timestamp"), F.col("ingestion_time")), key).alias("_last"),
        F.max_by(F.col("sensor_set_id"), F.when(F.coalesce(F.col("sensor_set_id"), F.lit("")) != "", key)).alias("sensor_set_id"),
    ]
    for name in FIELD_NAMES:
        aggs.append(F.max_by(F.struct(F.col(name).alias("v"), F.col("timestamp").alias("t")), F.when(F.col(name).isNotNull(), key)).alias(f"_{name}"))
    g = telemetry_ok.groupBy("sensor_id").agg(*aggs)
    cols: list[Column] = [
        F.col("sensor_id"),
        F.col("sensor_set_id"),
        F.col("_last.timestamp").alias("timestamp"),
        F.col("_last.ingestion_time").alias("last_seen"),
    ]
    for name in FIELD_NAMES:
        cols += [F.col(f"_{name}.v").alias(name), F.col(f"_{name}.t").alias(f"{name}_timestamp")]
    return g.select(*cols)


def _iso_text(ts: Column) -> Column:
    base = T.utc_text(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.when(frac != 0, F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(base)


def latest_readings(latest: DataFrame, site: str | None = None) -> DataFrame:
    """Twelve served columns of latest state, times as ISO text; optionally one site."""
    if site is not None:
        latest = latest.where(F.col("sensor_set_id") == site)
    return latest.select(
        "sensor_id",
        "sensor_set_id",
        "light_intensity",
        _iso_text(F.col("light_intensity_timestamp")).alias("light_intensity_timestamp"),
        "battery_voltage",
        "battery_percent",
        _iso_text(F.col("battery_percent_timestamp")).alias("battery_percent_timestamp"),
        "wifi_dbm",
        _iso_text(F.col("wifi_dbm_timestamp")).alias("wifi_dbm_timestamp"),
        "chip_temp_f",
        _iso_text(F.col("chip_temp_f_timestamp")).alias("chip_temp_f_timestamp"),
        _iso_text(F.col("last_seen")).alias("last_seen"),
    )


SITE_FINGERPRINT = ("sensors", "mixed", "summed")


def _site_fingerprints(latest: DataFrame) -> DataFrame:
    """Per site a fingerprint of its set of (sensor_id, last_seen) in which the rows' order plays no part.

    Besides their number it has 64 bits of one hash and the sum of another, so
    different sets agree by chance about once in 2**128 comparisons.
    """
    state = [F.col("sensor_id"), F.col("last_seen").isNull(), F.col("last_seen")]
    return latest.groupBy("sensor_set_id").agg(
        F.count(F.lit(1)).alias("sensors"),
        F.bit_xor(F.xxhash64(*state)).alias("mixed"),
        F.sum(F.xxhash64(F.lit("sum"), *state).cast("decimal(20,0)")).alias("summed"),
    )


def snapshot_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Whole new snapshot of every changed site, a heartbeat row for each unchanged one.

    A site changed when it had no earlier rows, its sensor set differs, or any
    sensor's ``last_seen`` differs.  Both snapshots are reduced to one fingerprint
    per site, and only the rows of sites whose fingerprints differ are fetched.
    """
    n = new.where(F.col("sensor_set_id").isNotNull()).select("sensor_set_id", "sensor_id", "last_seen", "light_intensity")
    then = [F.col(c).alias(f"_{c}") for c in SITE_FINGERPRINT]
    both = _site_fingerprints(n).join(_site_fingerprints(old).select("sensor_set_id", *then), "sensor_set_id", "left")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SITE_FINGERPRINT]
    flags = both.select("sensor_set_id", (~reduce(and_, same)).alias("changed"))
    changed = n.join(flags.where("changed"), "sensor_set_id").select(
        "sensor_set_id", F.lit(True).alias("changed"), "sensor_id", "last_seen", "light_intensity"
    )
    beats = flags.where("not changed").select(
        "sensor_set_id",
        F.lit(False).alias("changed"),
        F.lit(None).cast("string").alias("sensor_id"),
        F.lit(None).cast("timestamp").alias("last_seen"),
        F.lit(None).cast("double").alias("light_intensity"),
    )
    return changed.unionByName(beats)


def sensor_details(sensors: DataFrame, latest: DataFrame, site: str | None = None) -> DataFrame:
    """Registered sensors joined to their latest light, battery, Wi-Fi, temperature and last seen."""
    if site is not None:
        sensors = sensors.where(F.col("sensor_set_id") == site)
        latest = latest.where(F.col("sensor_set_id") == site)
    lat = latest.select("sensor_id", "sensor_set_id", "light_intensity", "battery_percent", "wifi_dbm", "chip_temp_f", "last_seen")
    return sensors.select("sensor_set_id", "sensor_id", "position_x_ft", "position_y_ft").join(
        lat, ["sensor_id", "sensor_set_id"], "left"
    ).select("sensor_set_id", "sensor_id", "position_x_ft", "position_y_ft", "light_intensity", "battery_percent", "wifi_dbm", "chip_temp_f", "last_seen")


def battery_life_forecast(telemetry_ok: DataFrame, min_points: int = 10) -> DataFrame:
    """Least-squares trend of battery percent per sensor and the time it reaches zero.

    Sums of x, y, x², xy are additive, so the fit is one partial aggregation
    per sensor; x is days since 1970.  A trend so flat that it reaches zero
    after the year 9999 projects no time.
    """
    pts = telemetry_ok.where(
        F.col("battery_percent").isNotNull()
        & (F.col("timestamp") >= T.lit_ts("2020-01-01T00:00:00Z"))
        & (F.col("timestamp") <= F.col("ingestion_time"))
    ).select("sensor_id", "timestamp", "battery_percent").distinct()
    day = F.unix_micros("timestamp") / F.lit(86_400_000_000.0)
    pts = pts.withColumn("x", day).withColumn("y", F.col("battery_percent").cast("double"))
    g = pts.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope("y", "x").alias("slope_per_day"),
        F.regr_intercept("y", "x").alias("_b"),
        F.max("x").alias("_xmax"),
    ).where(F.col("points") >= min_points)
    last = F.col("_b") + F.col("slope_per_day") * F.col("_xmax")
    x0 = -F.col("_b") / F.col("slope_per_day")
    reached = (F.col("slope_per_day") < 0) & (x0 < LAST_DAY)
    empty = F.when(reached, F.timestamp_micros(F.round(F.when(reached, x0) * 86_400_000_000.0).cast("bigint")))
    return g.select("sensor_id", "points", "slope_per_day", last.alias("last_percent"), empty.alias("projected_empty"))


def message_values(messages: DataFrame) -> DataFrame:
    """Elements of landed bodies as the message processor sees them (no base64 layer).

    Same rules as :func:`decode_envelope_values`: one row per array element,
    or one row at pos 0 for any other JSON value; unparseable bodies give none.
    """
    v = J.parse(F.col("data"))
    parsed = messages.select("message_id", "ingestion_time", v.alias("_v"), J.first_char(F.col("data")).alias("_k"))
    return parsed.select("message_id", "ingestion_time", F.posexplode(_elements()).alias("pos", "e"))


def landing_counts(messages: DataFrame) -> DataFrame:
    """Rows per (message_id, ingestion_time): identical landings of one message.

    Only ids and times are shuffled, never the bodies.
    """
    return messages.groupBy("message_id", "ingestion_time").agg(F.count(F.lit(1)).alias("copies"))


def parseable_messages(messages: DataFrame) -> DataFrame:
    return messages.where(J.parse(F.col("data")).isNotNull()).select("message_id").distinct()


def telemetry_to_keep(telemetry_ok: DataFrame, since) -> DataFrame:
    """The few rows per sensor on which later snapshots of :func:`change_feed` depend.

    Those are the last row, the last one with a site and the last one with a
    light value, among the rows landed before ``since`` and among the later ones
    each, so the intervals from ``since`` on can be computed again.
    """
    return last_rows(telemetry_ok, ["light_intensity"], (F.col("ingestion_time") >= T.lit_ts(since)).alias("_later"))


def last_rows(telemetry_ok: DataFrame, fields: Sequence[str] = FIELD_NAMES, *by: Column) -> DataFrame:
    """The few rows per sensor that its latest state comes from: the last one, the last with a site and the last with each of ``fields``."""
    key = F.struct(*arrival_order())
    row = F.struct(*telemetry_ok.columns)
    given = {"_last": F.lit(True), "_site": F.coalesce(F.col("sensor_set_id"), F.lit("")) != "", **{f"_{f}": F.col(f).isNotNull() for f in fields}}
    picked = telemetry_ok.groupBy("sensor_id", *by).agg(*[F.max_by(row, F.when(kept, key)).alias(name) for name, kept in given.items()])
    rows = picked.select(F.explode(F.array_distinct(F.array_compact(F.array(*given)))).alias("_row"))
    return rows.select("_row.*")


def change_feed(telemetry_ok: DataFrame, step_seconds: int = 60) -> DataFrame:
    """Snapshots of every site that changes at the end of each ``step_seconds`` interval of landing time.

    Equivalent to comparing the latest-state snapshot before each interval end
    with the previous one: a site changes when one of its sensors lands a row
    (its ``last_seen`` moves) or a sensor moves in or out of it.  Per-sensor
    running aggregates over intervals replace one snapshot per interval, and
    each changed site is joined to its members' state as of that interval.
    """
    key = F.struct(*arrival_order())
    site_ok = F.coalesce(F.col("sensor_set_id"), F.lit("")) != ""
    r = telemetry_ok.where(F.col("ingestion_time").isNotNull()).withColumn(
        "j", T.floor_seconds(F.col("ingestion_time"), step_seconds) + F.expr(f"INTERVAL {step_seconds} SECONDS")
    )
    per = r.groupBy("sensor_id", "j").agg(
        F.max_by("ingestion_time", key).alias("seen_v"),
        F.max(key).alias("seen_k"),
        F.max_by(F.when(site_ok, F.col("sensor_set_id")), F.when(site_ok, key)).alias("site_v"),
        F.max(F.when(site_ok, key)).alias("site_k"),
        F.max_by(F.col("light_intensity"), F.when(F.col("light_intensity").isNotNull(), key)).alias("light_v"),
        F.max(F.when(F.col("light_intensity").isNotNull(), key)).alias("light_k"),
    )
    w = Window.partitionBy("sensor_id").orderBy("j").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = per.select(
        "sensor_id",
        "j",
        F.max_by("seen_v", "seen_k").over(w).alias("last_seen"),
        F.max_by("site_v", "site_k").over(w).alias("site"),
        F.max_by("light_v", "light_k").over(w).alias("light_intensity"),
    ).withColumn("prev_site", F.lag("site").over(Window.partitionBy("sensor_id").orderBy("j")))
    changed = (
        state.select("j", F.explode(F.array_distinct(F.array("site", "prev_site"))).alias("sensor_set_id"))
        .where(F.col("sensor_set_id").isNotNull())
        .distinct()
    )
    members = state.where(F.col("site").isNotNull()).select(F.col("site").alias("sensor_set_id"), "sensor_id").distinct()
    asks = changed.join(members, "sensor_set_id").select(
        "sensor_id", "j", F.lit(1).alias("_k"), F.col("sensor_set_id").alias("_ask"), F.lit(None).cast("struct<site:string,last_seen:timestamp,light_intensity:double>").alias("_s")
    )
    facts = state.select(
        "sensor_id", "j", F.lit(0).alias("_k"), F.lit(None).cast("string").alias("_ask"), F.struct("site", "last_seen", "light_intensity").alias("_s")
    )
    w2 = Window.partitionBy("sensor_id").orderBy("j", "_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    asof = asks.unionByName(facts).withColumn("_now", F.last("_s", ignorenulls=True).over(w2)).where(F.col("_k") == 1)
    return asof.where(F.col("_now.site") == F.col("_ask")).select(
        F.col("j").alias("batch_end"),
        F.col("_ask").alias("sensor_set_id"),
        "sensor_id",
        F.col("_now.last_seen").alias("last_seen"),
        F.col("_now.light_intensity").alias("light_intensity"),
    )
