"""Column expressions for delay calculations, range checks and on-time flags."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, signum

from legwork.functions.times import elapsed

ON_TIME_MINUTES = 15
# A leg more than two hours early or a day late indicates a date error rather than a real delay.
PLAUSIBLE_DELAY_RANGE = (-120, 1440)

_INT_MAX = 2**31 - 1


def delay_minutes(scheduled: Column, actual: Column) -> Column:
    """Return the delay in minutes, truncated toward zero.

    The result is negative for an early leg and NULL if either timestamp is NULL.
    """
    return _clamp_to_int(elapsed(scheduled, actual, "minute"))


def minutes_recovered(departure_delay: Column, arrival_delay: Column) -> Column:
    """Return departure delay minus arrival delay. A leg can recover time and still arrive late."""
    return _clamp_to_int(departure_delay.cast("bigint") - arrival_delay)


def out_of_range(
    delays: Sequence[Column], bounds: tuple[int, int] = PLAUSIBLE_DELAY_RANGE
) -> Column:
    """Return whether any delay is outside the inclusive bounds. Never returns NULL."""
    return reduce(or_, [delay.between(*bounds).eqNullSafe(False) for delay in delays])


def on_time(delay: Column, threshold: int = ON_TIME_MINUTES) -> Column:
    """Return whether the delay is at most `threshold`, or NULL if the delay is NULL."""
    return delay <= threshold


def _clamp_to_int(minutes: Column) -> Column:
    """Cast to int, clamping on overflow so sentinel dates such as year 9999 stay out of range."""
    return coalesce(minutes.try_cast("int"), (signum(minutes) * _INT_MAX).cast("int"))
