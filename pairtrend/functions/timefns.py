"""Time expressions: epoch arithmetic on microseconds, strict text parsing.

All of them work on UTC instants and do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

# yyyy-MM-dd HH:mm:ss with two-digit parts, the CSV trade time.
CSV_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# ISO 8601 in UTC with up to six fractional digits, the feed trade time.
FEED_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|\+00:00)\z"


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity."""
    d = F.lit(divisor)
    return ((value - F.pmod(value, d)) / d).cast("long")


def event_millis(ts: Column) -> Column:
    """Epoch milliseconds of an instant, rounded down."""
    return floor_div(F.unix_micros(ts), 1000)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_micros(floor_div(F.unix_micros(ts), MICROS_PER_HOUR) * MICROS_PER_HOUR)


def seconds_to_ts(seconds: Column) -> Column:
    """Instant at a whole number of seconds since the epoch."""
    return F.timestamp_seconds(seconds)


def parse_csv_time(text: Column) -> Column:
    """Strict zone-less ``yyyy-MM-dd HH:mm:ss`` read as UTC, else null.

    Single-digit parts, fractions, a ``T``, zones, surrounding spaces, hour 24
    and impossible dates such as 30 February all give null.  The text is
    checked against the exact pattern first, so the cast only ever sees the
    accepted form, with an explicit UTC offset appended.
    """
    return F.when(text.rlike(CSV_TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def parse_feed_time(text: Column) -> Column:
    """ISO 8601 UTC time (``Z`` or ``+00:00``, up to 6 fractional digits), else null."""
    return F.when(text.rlike(FEED_TIME_PATTERN), text.try_cast("timestamp"))
