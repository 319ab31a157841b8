"""Body validation, unnesting into readings, and reject accounting.

Bodies arrive as text.  Each is parsed once into a VARIANT, so one bad
element or field never nulls the rest of its message.  ``arrival`` order
(ingestion_time with nulls first, then message_id, then pos) stands in for the
order in which a single-threaded consumer would have seen the elements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luxgrid.functions import jsonv as J
from luxgrid.functions import times as T
from luxgrid.operators.tables import computed_once

INVALID_JSON = "invalid_json"
WRONG_TYPE = "wrong_type"
EMPTY_ARRAY = "empty_array"


def arrival_order(prefix: str = "") -> list[Column]:
    """Sort key of the landing order: ingestion_time (null first), message_id, pos."""
    p = prefix
    return [
        F.col(f"{p}ingestion_time").isNotNull(),
        F.col(f"{p}ingestion_time"),
        F.col(f"{p}message_id"),
        F.col(f"{p}pos"),
    ]


def _reject_reason(v: Column, text: Column) -> Column:
    kind = J.first_char(text)
    return (
        F.when(v.isNull() | J.is_json_null(v), F.lit(INVALID_JSON))
        .when(kind == "{", F.lit(None).cast("string"))
        .when((kind == "[") & F.try_variant_get(v, "$[0]", "variant").isNull(), F.lit(EMPTY_ARRAY))
        .when(kind == "[", F.lit(None).cast("string"))
        .otherwise(F.lit(WRONG_TYPE))
    )


def validate_payloads(messages: DataFrame) -> DataFrame:
    """Accept a non-empty array or an object (wrapped in an array); reject the rest with a reason.

    Columns: message_id, ingestion_time, accepted, reject_reason, data.
    """
    v = J.parse(F.col("data"))
    out = messages.select("message_id", "ingestion_time", "data", v.alias("_v"))
    reason = _reject_reason(F.col("_v"), F.col("data"))
    obj = J.first_char(F.col("data")) == "{"
    return out.select(
        "message_id",
        "ingestion_time",
        reason.isNull().alias("accepted"),
        reason.alias("reject_reason"),
        F.when(reason.isNull(), F.when(obj, F.concat(F.lit("["), F.col("data"), F.lit("]"))).otherwise(F.col("data"))).alias("data"),
    )


def accepted_bodies(messages: DataFrame) -> DataFrame:
    """Raw-table rows: accepted bodies with their normalised data, other columns unchanged."""
    checked = validate_payloads(messages)
    return checked.where("accepted").select("message_id", "data", "ingestion_time")


def body_elements(messages: DataFrame) -> DataFrame:
    """One row per element of every accepted body: message_id, ingestion_time, pos, e (VARIANT)."""
    v = J.parse(F.col("data"))
    parsed = messages.select("message_id", "ingestion_time", v.alias("_v"), J.first_char(F.col("data")).alias("_k"))
    elems = F.when(F.col("_k") == "{", F.array(F.col("_v"))).otherwise(J.elements(F.col("_v")))
    # a rejected body has no elements; a filter would parse every body once more
    accepted = F.when(_reject_reason(F.col("_v"), F.col("_k")).isNull(), elems)
    return parsed.select("message_id", "ingestion_time", F.posexplode(accepted).alias("pos", "e"))


def _reading_values(elements: DataFrame) -> DataFrame:
    """The three reading fields as SQL values; non-objects and absent keys give null.

    Light is read as text and then converted, so numbers and numeric text give a
    value while true, false, NaN and infinities do not.  The texts are projected
    first so that each is parsed once.
    """
    e = F.col("e")
    step = elements.select(
        "*",
        F.try_variant_get(e, "$.sensor_id", "string").alias("sensor_id"),
        F.try_variant_get(e, "$.sensor_set_id", "string").alias("sensor_set_id"),
        F.try_variant_get(e, "$.light_intensity", "string").try_cast("double").alias("_light"),
        F.try_variant_get(e, "$.timestamp", "string").alias("_ts_text"),
    )
    light = F.when(~F.isnan("_light") & (F.abs("_light") < float("inf")), F.col("_light")).alias("light_intensity")
    return computed_once(step, elements.columns, [F.col("sensor_id"), F.col("sensor_set_id"), light, T.parse_iso(F.col("_ts_text")).alias("timestamp")])


def explode_readings(messages: DataFrame) -> DataFrame:
    """Typed light readings of every accepted body; elements without value, sensor or time give nothing.

    No de-duplication: a redelivered message gives its readings again.
    """
    typed = _reading_values(body_elements(messages))
    keep = F.col("sensor_id").isNotNull() & F.col("light_intensity").isNotNull() & F.col("timestamp").isNotNull()
    return typed.where(keep).select(
        "message_id", "pos", "ingestion_time", "sensor_id", "sensor_set_id", "timestamp", "light_intensity"
    )


def reject_reason_column() -> Column:
    e = F.col("e")
    given = lambda name: J.field(e, name).isNotNull() & ~J.is_json_null(J.field(e, name))
    return (
        F.when(~J.is_object(e), F.lit("not_object"))
        .when(F.col("sensor_id").isNull(), F.lit("no_sensor"))
        .when(~given("light_intensity"), F.lit("no_light"))
        .when(F.col("light_intensity").isNull(), F.lit("bad_light"))
        .when(~given("timestamp"), F.lit("no_time"))
        .when(F.col("timestamp").isNull(), F.lit("bad_time"))
    )


def rejected_elements(messages: DataFrame) -> DataFrame:
    """Elements of accepted bodies that cannot become readings, with the first failing reason."""
    typed = _reading_values(body_elements(messages))
    failing = typed.where(F.col("sensor_id").isNull() | F.col("light_intensity").isNull() | F.col("timestamp").isNull())
    return failing.select(
        "message_id",
        "pos",
        "ingestion_time",
        "sensor_id",
        reject_reason_column().alias("reason"),
    ).where(F.col("reason").isNotNull())


def sorted_elements(messages: DataFrame) -> DataFrame:
    """One pass over raw bodies that sorts every piece into readings, rejected elements and rejected bodies.

    Columns: ``kind`` ('reading', 'reject' or 'quarantine'), message_id, pos,
    ingestion_time, sensor_id, sensor_set_id, timestamp, light_intensity,
    reason.  Each body is parsed once; a writer can split the result with
    ``partitionBy('kind')`` in a single job.
    """
    v = J.parse(F.col("data"))
    parsed = messages.select("message_id", "ingestion_time", v.alias("_v"), J.first_char(F.col("data")).alias("_k"))
    parsed = parsed.withColumn("_body_reason", _reject_reason(F.col("_v"), F.col("_k")))
    elems = F.when(F.col("_body_reason").isNotNull(), F.array(F.lit(None).cast("variant"))).when(
        F.col("_k") == "{", F.array(F.col("_v"))
    ).otherwise(J.elements(F.col("_v")))
    exploded = parsed.select("message_id", "ingestion_time", "_body_reason", F.posexplode(elems).alias("pos", "e"))
    typed = _reading_values(exploded)
    ok = F.col("sensor_id").isNotNull() & F.col("light_intensity").isNotNull() & F.col("timestamp").isNotNull()
    kind = F.when(F.col("_body_reason").isNotNull(), F.lit("quarantine")).when(ok, F.lit("reading")).otherwise(F.lit("reject"))
    reason = F.when(F.col("_body_reason").isNotNull(), F.col("_body_reason")).when(~ok, reject_reason_column())
    return typed.select(
        kind.alias("kind"),
        "message_id",
        F.when(F.col("_body_reason").isNull(), F.col("pos")).alias("pos"),
        "ingestion_time",
        "sensor_id",
        "sensor_set_id",
        "timestamp",
        "light_intensity",
        reason.alias("reason"),
    )


def reject_reasons(messages: DataFrame) -> DataFrame:
    """Count of non-reading elements per (sensor_id, first failing reason)."""
    return rejected_elements(messages).groupBy("sensor_id", "reason").agg(F.count(F.lit(1)).alias("elements"))


def retain_raw(raw: DataFrame, now, days: int = 1825) -> DataFrame:
    """Rows whose UTC ingestion date is on or after ``date(now) - days``; null times are kept."""
    cutoff = F.date_sub(F.to_date(T.lit_ts(now)), days)
    day = F.to_date("ingestion_time")
    return raw.where(day.isNull() | (day >= cutoff))


def reading_cursor(readings: DataFrame) -> Column:
    """Greatest ingestion_time in the readings table, or the epoch when it is empty."""
    return F.coalesce(F.max("ingestion_time"), T.lit_ts(T.EPOCH))


def new_messages(raw: DataFrame, readings: DataFrame) -> DataFrame:
    """Raw rows landed strictly after the newest ingestion_time already in ``readings``.

    The cursor is a one-row aggregate, so the join against it is a broadcast of
    a single row and the raw scan stays a filter.
    """
    cursor = readings.agg(reading_cursor(readings).alias("_cursor"))
    return raw.join(F.broadcast(cursor), F.col("ingestion_time") > F.col("_cursor"), "inner").drop("_cursor")


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Message ids landed more than once, with copy counts and first/last landing."""
    return (
        messages.groupBy("message_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("ingestion_time").alias("distinct_landings"),
            F.min("ingestion_time").alias("first_landing"),
            F.max("ingestion_time").alias("last_landing"),
        )
        .where("copies > 1")
    )


def clock_skew_report(readings: DataFrame) -> DataFrame:
    """Per sensor: readings, readings ahead of landing, readings with an unset clock, largest lead."""
    ahead = F.col("timestamp") > F.col("ingestion_time")
    lead = F.floor(T.seconds_between(F.col("timestamp"), F.col("ingestion_time"))).cast("bigint")
    return readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.coalesce(ahead, F.lit(False))).alias("future_readings"),
        F.count_if(F.col("timestamp") < T.lit_ts("2020-01-01T00:00:00Z")).alias("unset_clock_readings"),
        F.max(F.when(ahead, lead)).alias("max_lead_seconds"),
    )


def lateness_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50/90/99th percentiles of landing delay (seconds) per site.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a hot site is summarised on every map task before the shuffle.
    """
    late = T.seconds_between(F.col("ingestion_time"), F.col("timestamp"))
    q = F.percentile_approx(late, [0.5, 0.9, 0.99], accuracy)
    return (
        readings.where(F.col("ingestion_time").isNotNull())
        .groupBy("sensor_set_id")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("sensor_set_id", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def distinct_sensors_per_site_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting sensors (HyperLogLog++) and exact readings per site and UTC day."""
    return readings.groupBy("sensor_set_id", F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("sensor_id", rsd).alias("sensors"),
        F.count(F.lit(1)).alias("readings"),
    )


def registry_mismatch(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Unregistered reporters, silent registered sensors, and sensors reporting from another site."""
    latest = (
        readings.groupBy("sensor_id")
        .agg(F.max_by(F.col("sensor_set_id"), F.struct(F.col("timestamp"), *arrival_order())).alias("reported_site"))
        .withColumn("_reports", F.lit(True))
    )
    reg = sensors.select("sensor_id", F.col("sensor_set_id").alias("registered_site"), F.lit(True).alias("_registered"))
    both = reg.join(latest, "sensor_id", "full_outer")
    issue = (
        F.when(F.col("_registered").isNull(), F.lit("unregistered"))
        .when(F.col("_reports").isNull(), F.lit("silent"))
        .when(~F.col("registered_site").eqNullSafe(F.col("reported_site")) | F.col("reported_site").isNull(), F.lit("moved"))
    )
    return both.select("sensor_id", issue.alias("issue"), "registered_site", "reported_site").where(F.col("issue").isNotNull())
