"""Timestamp arithmetic that is independent of the session time zone.

``unix_seconds``, ``date_trunc`` and ``timestampdiff`` first convert a ``timestamp_ntz`` to the
session time zone, which shifts results and breaks them around daylight-saving transitions.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_replace, when, window

from plantseries.functions.columns import column

HOUR = 3_600
DAY = 86_400

# yyyy-MM-dd HH:mm:ss. The cast checks that the date is valid.
TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def calendar_date(day: date) -> Column:
    """Return a date literal. Any year is supported."""
    return lit(day.isoformat()).cast("date")


def interval_literal(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return expr(f"INTERVAL '{seconds:d}' SECOND")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, including fractional seconds."""
    return (column(end) - column(start)).cast("decimal(18, 6)").cast("double")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return the Unix time in whole seconds, rounded down, interpreting the timestamp as UTC."""
    # The cast truncates towards zero, so measure from the minimum timestamp to avoid negative intervals.
    since_year_one = (column(timestamp) - timestamp_ntz_literal(datetime.min)).cast(
        "long"
    )
    return since_year_one - (datetime(1970, 1, 1) - datetime.min).days * DAY


def bucket_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains the timestamp.

    Spark allows only one window duration per projection and drops rows with a null timestamp.
    """
    return window(column(timestamp), f"{seconds} seconds").start


def calendar_day(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return column(timestamp).cast("date")


def parse_compact_timestamp(digits: Column) -> Column:
    """Parse a ``yyyyMMddHHmmss`` string, returning null if it is not a valid timestamp."""
    formatted = regexp_replace(
        digits, r"\A(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\z", "$1-$2-$3 $4:$5:$6"
    )
    return when(formatted.rlike(TIMESTAMP_PATTERN), formatted.try_cast("timestamp_ntz"))
