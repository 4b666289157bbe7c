"""Conversions between RFC 3339 strings and TIMESTAMP_NTZ values in UTC."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    substring_index,
    translate,
    trunc,
)

from tideweir.functions.text import quoted

# RFC 3339 patterns. Invalid calendar dates are rejected by the subsequent casts.
_LOCAL_DATETIME_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"
)
_UTC_TIMESTAMP_PATTERN = _LOCAL_DATETIME_PATTERN + r"Z\z"
_OFFSET_TIMESTAMP_PATTERN = _LOCAL_DATETIME_PATTERN + r"[+-](?:[01]\d|2[0-3]):[0-5]\d\z"


def parse_timestamp_sql(text: str) -> str:
    """Return SQL that parses the SQL expression ``text`` to a UTC timestamp, or null if it isn't RFC 3339."""
    local_timestamp = (
        f"try_cast(substr({text}, 1, length({text}) - 6) AS timestamp_ntz)"
    )
    offset = f"try_cast(substr({text}, -6) AS INTERVAL HOUR TO MINUTE)"
    return (
        f"CASE WHEN {text} RLIKE r'{_UTC_TIMESTAMP_PATTERN}' THEN try_cast({text} AS timestamp_ntz)"
        f" WHEN {text} RLIKE r'{_OFFSET_TIMESTAMP_PATTERN}' THEN {local_timestamp} - {offset} END"
    )


def parse_timestamp(column: str) -> Column:
    """Parse an RFC 3339 string column to UTC timestamps, truncated to microseconds. Invalid values become null."""
    return expr(parse_timestamp_sql(quoted(column)))


def format_timestamp_sql(timestamp: str) -> str:
    """SQL that writes a UTC timestamp like ``2024-07-08T06:00:00Z``, with its fraction if it has one."""
    return f"concat(replace(string({timestamp}), ' ', 'T'), 'Z')"


def format_timestamp(timestamp: Column, *, whole_seconds: bool = False) -> Column:
    """Write a UTC timestamp like ``2024-07-08T06:00:00Z``, with its fraction unless ``whole_seconds``."""
    text = translate(timestamp.cast("string"), " ", "T")
    return concat(substring_index(text, ".", 1) if whole_seconds else text, lit("Z"))


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal independent of time zone settings. A naive ``timestamp`` is treated as UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def days_before(reference_date: date, days: int) -> datetime:
    """Return midnight at the start of the day that is ``days`` days before ``reference_date``."""
    return datetime.combine(reference_date, time()) - timedelta(days=days)


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time between two timestamp columns, floored to whole seconds."""
    micros = f"timestampdiff(MICROSECOND, {start_col}, {end_col})"
    return expr(f"({micros} - pmod({micros}, 1000000)) div 1000000")


def hour_start(column: str) -> Column:
    """Truncate a timestamp column to the hour."""
    return expr(
        f"timestampadd(HOUR, hour({column}), cast(cast({column} AS date) AS timestamp_ntz))"
    )


def period_start(column: str, period: str) -> Column:
    """Truncate a timestamp column to the first day of its ``"month"`` or ``"week"`` (starting on Monday)."""
    return trunc(col(column).cast("date"), period)
