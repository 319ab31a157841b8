"""Time parsing, rendering and local-day arithmetic."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)

# ISO-8601 date-time as devices send it: 'T' or space, up to microseconds,
# zone 'Z', '+hh:mm' / '-hh:mm', or none (read as UTC).
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"


def lit_ts(value: _dt.datetime | str | None) -> Column:
    """A timestamp literal from an aware datetime or ISO text with a zone."""
    if value is None:
        return F.lit(None).cast("timestamp")
    value = to_datetime(value)
    micros = int((value - EPOCH) / _dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def to_datetime(value: _dt.datetime | str) -> _dt.datetime:
    """An aware datetime; one without a zone is refused, since Spark hands out such values in the driver's own zone."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        raise ValueError(f"{value} has no time zone")
    return value


def from_micros(micros: int) -> _dt.datetime:
    """The UTC datetime of microseconds since the epoch."""
    return EPOCH + _dt.timedelta(microseconds=micros)


def parse_iso(text: Column) -> Column:
    """Instant of ISO text; null when the text is not of that form."""
    zoned = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    return F.when(text.rlike(ISO_PATTERN), F.when(zoned, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp"))


def parse_minute_text(text: Column) -> Column:
    """``yyyy-MM-dd'T'HH:mm`` read as UTC, hours 00..23; null otherwise."""
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d$")
    return F.when(ok, F.try_to_timestamp(F.concat(text, F.lit(":00Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def floor_seconds(ts: Column, seconds: int) -> Column:
    """Epoch-aligned floor of an instant to a multiple of ``seconds``."""
    micros = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def minute_of(ts: Column) -> Column:
    return floor_seconds(ts, 60)


def utc_text(ts: Column, fmt: str) -> Column:
    """Render an instant in UTC (the session zone is pinned to UTC)."""
    return F.date_format(ts, fmt)


def zone_or_utc(tz: Column) -> Column:
    return F.coalesce(F.nullif(tz, F.lit("")), F.lit("UTC"))


def local_date(ts: Column, tz: Column) -> Column:
    """Calendar date of an instant in a zone given per row."""
    return F.to_date(F.from_utc_timestamp(ts, tz))


def local_midnight(day: Column, tz: Column) -> Column:
    """The instant of local midnight starting ``day`` in zone ``tz``."""
    return F.to_utc_timestamp(day.cast("timestamp"), tz)


def seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
