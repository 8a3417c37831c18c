"""Timestamp parsing and calendar features, independent of the session time zone.

``parse_timestamp`` accepts only ``YYYY-MM-DDThh:mm:ssZ``; ``parse_wall_clock_time`` and ``epoch_second`` also accept
other ISO 8601 formats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    expr,
    format_string,
    hour,
    lit,
    month,
    raise_error,
    regexp_extract,
    replace,
    rpad,
    substring,
    timestamp_add,
    weekday,
    when,
)

_UTC_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_EPOCH = "TIMESTAMP_NTZ'1970-01-01'"
_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7])(?::?[0-5]\d)?|18(?::?00)?)"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"
# Group 1 is the date and optional time, group 2 the optional UTC offset. A fraction is allowed only after seconds.
_ISO_TIMESTAMP_PATTERN = rf"\A((?!0000)\d{{4}}-\d\d-\d\d(?:\z|[T ]{_TIME_PATTERN}))(?:(?<=:\d\d:\d\d)[.]\d{{1,9}})?(?:Z|({_OFFSET_PATTERN}))?\z"


def parse_timestamp(column: str, strict: bool = False) -> Column:
    """Parse a UTC timestamp string as ``timestamp_ntz``. Invalid input yields null, or an error if ``strict``."""
    text = col(column)
    parsed = when(
        text.rlike(_UTC_TIMESTAMP_PATTERN) & ~text.startswith("0000"),
        substring(text, 1, 19).try_cast("timestamp_ntz"),
    )
    return (
        coalesce(parsed, raise_error(format_string("unreadable timestamp: %s", text)))
        if strict
        else parsed
    )


def parse_wall_clock_time(column: str) -> Column:
    """Parse an ISO 8601 string as wall-clock time, truncated to seconds and ignoring the offset; null if invalid.

    A date without a time is midnight. The time follows 'T' or a space, as hh:mm or hh:mm:ss with up to nine
    fractional digits, and may end in 'Z' or an offset of at most 18 hours, formatted as hh, hhmm or hh:mm.
    """
    return regexp_extract(column, _ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def epoch_second(column: str) -> Column:
    """Convert a string accepted by ``parse_wall_clock_time`` to Unix epoch seconds. A missing offset means UTC."""
    offset = rpad(
        replace(regexp_extract(column, _ISO_TIMESTAMP_PATTERN, 2), lit(":")), 5, "0"
    )
    offset_minutes = substring(offset, 2, 2).cast("int") * 60 + substring(
        offset, 4, 2
    ).cast("int")
    wall_clock_seconds = (parse_wall_clock_time(column) - expr(_EPOCH)).cast("bigint")
    return (
        wall_clock_seconds
        - when(offset.startswith("-"), -60).otherwise(60) * offset_minutes
    )


def epoch_to_local_time(epoch_seconds: Column, time_zone: str) -> Column:
    """Convert Unix epoch seconds to local time in ``time_zone``, accounting for daylight saving time."""
    return convert_timezone(
        lit("UTC"), lit(time_zone), timestamp_add("SECOND", epoch_seconds, expr(_EPOCH))
    )


def timestamp_error_reason(column: str) -> Column:
    """Return why a timestamp string fails to parse ('missing', 'wrong_form' or 'impossible'), or null if valid."""
    text = col(column)
    return (
        when(text.isNull() | (text == ""), "missing")
        .when(~text.rlike(_UTC_TIMESTAMP_PATTERN), "wrong_form")
        .when(parse_timestamp(column).isNull(), "impossible")
    )


def extract_calendar_parts(
    timestamp: Column, weekday_column: str = "weekday"
) -> dict[str, Column]:
    """Return the hour (0-23), weekday (Monday is 0) and month (1-12), keyed by column name."""
    return {
        "hour": hour(timestamp),
        weekday_column: weekday(timestamp),
        "month": month(timestamp),
    }


def calendar_period(column: str, unit: str) -> Column:
    """Return the 'day' (YYYY-MM-DD) or 'month' (YYYY-MM) of a timestamp string, or 'unknown' if it fails to parse."""
    period = substring(column, 1, {"day": 10, "month": 7}[unit])
    return when(parse_timestamp(column).isNotNull(), period).otherwise("unknown")
