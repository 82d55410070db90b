"""Column expressions for wall-clock timestamps.

Flight times are in airport local time, so they use `timestamp_ntz` throughout. Spark's
`date_format`, `date_trunc` and `timestamp_diff` convert such values through the session time zone,
shifting any that fall in a daylight-saving gap. This module avoids those functions, so results do
not depend on the session time zone.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    dayofweek,
    elt,
    hour,
    lit,
    lpad,
    minute,
    octet_length,
    substring,
    trunc,
    when,
)

_MIN_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in audit columns."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal with the same wall-clock time as `value`."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def lenient_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, truncating to microseconds. Return NULL for invalid input.

    The length check prevents a bare number from parsing as a year, or a bare date as midnight.
    """
    return when(
        octet_length(text) >= _MIN_TIMESTAMP_LENGTH, text.try_cast("timestamp_ntz")
    )


def clock_time(moment: Column) -> Column:
    """Format the time of day as 'HH:mm'."""
    return concat(lpad(hour(moment), 2, "0"), lit(":"), lpad(minute(moment), 2, "0"))


def month_start(moment: Column) -> Column:
    """Truncate a timestamp to midnight on the first day of its month."""
    return trunc(moment.cast("date"), "month").cast("timestamp_ntz")


def month_label(moment: Column) -> Column:
    """Format the month as 'yyyy-MM'."""
    return substring(moment.cast("date").cast("string"), 1, 7)


def weekday_name(moment: Column, day_names: Sequence[str]) -> Column:
    """Look up the weekday in seven `day_names`, Sunday first. Return NULL for a NULL timestamp."""
    return elt(dayofweek(moment), *map(lit, day_names))


def elapsed(start: Column, end: Column, unit: str) -> Column:
    """Return `end - start` as a bigint of whole days, hours or minutes, truncated toward zero."""
    return (end - start).cast(f"interval {unit}").cast("bigint")
