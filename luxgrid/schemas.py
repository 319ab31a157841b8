"""Explicit schemas of the tables (never inferred)."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


def extend(schema: StructType, *fields: tuple[str, object]) -> StructType:
    """A new schema: ``schema`` followed by ``fields`` (the original is left unchanged)."""
    return StructType(list(schema.fields) + [StructField(n, t, True) for n, t in fields])


RAW_MESSAGES = _s(("message_id", StringType()), ("data", StringType()), ("ingestion_time", TimestampType()))

SENSORS = _s(
    ("sensor_id", StringType()),
    ("position_x_ft", DoubleType()),
    ("position_y_ft", DoubleType()),
    ("board", StringType()),
    ("has_display", BooleanType()),
    ("light_sensor_model", StringType()),
    ("display_model", StringType()),
    ("wifi_antenna", StringType()),
    ("sensor_set_id", StringType()),
)

SITES = _s(("sensor_set_id", StringType()), ("timezone", StringType()), ("latitude", DoubleType()), ("longitude", DoubleType()))

READINGS = _s(
    ("message_id", StringType()),
    ("pos", IntegerType()),
    ("ingestion_time", TimestampType()),
    ("sensor_id", StringType()),
    ("sensor_set_id", StringType()),
    ("timestamp", TimestampType()),
    ("light_intensity", DoubleType()),
)

MINUTES = _s(
    ("observation_minute", TimestampType()),
    ("sensor_id", StringType()),
    ("smoothed_light_intensity", DoubleType()),
    ("sensor_set_id", StringType()),
    ("last_updated", TimestampType()),
)

#: The minutes of one sensor in a quarter hour.
QUARTERS = _s(
    ("sensor_id", StringType()),
    ("quarter", TimestampType()),
    ("minutes", ArrayType(_s(*[(f.name, f.dataType) for f in MINUTES if f.name != "sensor_id"]))),
)

SERIES = _s(
    ("doc_id", StringType()),
    ("sensor_id", StringType()),
    ("observation_minute", TimestampType()),
    ("smoothed_light_intensity", LongType()),
    ("sensor_set_id", StringType()),
)

TELEMETRY_FIELDS = (
    ("light_intensity", DoubleType()),
    ("status", StringType()),
    ("battery_voltage", DoubleType()),
    ("battery_percent", IntegerType()),
    ("wifi_dbm", IntegerType()),
    ("chip_temp_c", DoubleType()),
    ("chip_temp_f", DoubleType()),
    ("commit_sha", StringType()),
    ("commit_timestamp", StringType()),
)

EXPORT_CURSORS = _s(
    ("export_name", StringType()),
    ("cursor", TimestampType()),
    ("cursor_key", StringType()),
    ("rows_processed", LongType()),
    ("last_run", TimestampType()),
)

DAILY_MEASURES = (
    "daylight_duration",
    "sunshine_duration",
    "temperature_2m_max",
    "temperature_2m_min",
    "uv_index_max",
    "uv_index_clear_sky_max",
    "rain_sum",
    "showers_sum",
    "precipitation_sum",
    "snowfall_sum",
    "precipitation_hours",
)

HOURLY_MEASURES = (
    "temperature_2m",
    "precipitation",
    "relative_humidity_2m",
    "cloud_cover",
    "visibility",
    "soil_temperature_0cm",
    "soil_moisture_1_to_3cm",
    "uv_index",
    "uv_index_clear_sky",
    "shortwave_radiation",
    "direct_radiation",
    "wind_speed_10m",
)

DATE = DateType()
