"""Arithmetic and formatting for timezone-naive UTC timestamps (`timestamp_ntz`).

Spark's `date_trunc`, `date_format` and `timestampdiff` convert through the session time zone,
which shifts hours around daylight saving transitions. These functions avoid that conversion.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    ceil,
    concat,
    expr,
    hour,
    lit,
    sequence,
    substring_index,
    transform,
    translate,
    trunc,
    unix_date,
    when,
)

from gridcarbon.functions.columns import ColumnOrName, as_column

MICROS_PER_HOUR = 3_600_000_000
_EPOCH = datetime(1970, 1, 1)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    return as_utc(datetime.now(UTC))


def utc_literal(dt: datetime) -> Column:
    return lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def hours(count: Column | int) -> Column:
    """Return an interval of `count` hours."""
    return expr("INTERVAL 1 HOUR") * count


def day_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(timestamp), "month")


def hour_floor(timestamp: ColumnOrName) -> Column:
    return day_of(timestamp).cast("timestamp_ntz") + hours(hour(timestamp))


def epoch_hours(timestamp: ColumnOrName) -> Column:
    """Return the hours since the Unix epoch, rounded down."""
    return unix_date(day_of(timestamp)).cast("long") * 24 + hour(timestamp)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    seconds = (as_column(end) - as_column(start)).cast("decimal(19,6)")
    return (seconds * 1_000_000).cast("long")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return micros_between(utc_literal(_EPOCH), timestamp)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from `start` to `end`, with microsecond precision."""
    return micros_between(start, end) / MICROS_PER_HOUR


def whole_hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the hours from `start` to a later `end`, rounded down."""
    return call_function("div", as_column(end) - as_column(start), hours(1))


def hourly_steps(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of hourly timestamps from `start` to `end`, both exclusive, or null if none."""
    n_steps = ceil(hours_between(start, end)) - 1
    timestamps = transform(
        sequence(lit(1), n_steps), lambda step: as_column(start) + hours(step)
    )
    return when(as_column(end) - as_column(start) > hours(1), timestamps)


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601, e.g. 2024-03-15T18:00:00+00:00."""
    return concat(translate(_format_to_seconds(timestamp), " ", "T"), lit("+00:00"))


def run_stamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a sortable, path-safe string, e.g. 20240315T180200Z."""
    return concat(translate(_format_to_seconds(timestamp), " -:", "T"), lit("Z"))


def _format_to_seconds(timestamp: ColumnOrName) -> Column:
    return substring_index(as_column(timestamp).cast("string"), ".", 1)
