"""Calendar arithmetic on hour numbers ("steps") and on timestamps.

Timestamps are bucketed by epoch seconds, so results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def day_number(step_col: str = "step") -> Column:
    """Return the day number of an hourly step: steps 1 to 24 are day 1."""
    return _period_number(step_col, HOURS_PER_DAY)


def week_number(step_col: str = "step") -> Column:
    """Return the week number of an hourly step: steps 1 to 168 are week 1."""
    return _period_number(step_col, HOURS_PER_WEEK)


def step_to_interval(step_col: str = "step") -> Column:
    """Convert an hourly step to a day-time interval. Casting it to bigint gives seconds."""
    return F.make_dt_interval(hours=step_col)


def interval_index(timestamp_col: str, seconds: int) -> Column:
    """Return the number of whole intervals of ``seconds`` between the epoch and a timestamp."""
    return F.floor(F.unix_seconds(timestamp_col) / seconds)


def interval_index_to_timestamp(index: Column, seconds: int) -> Column:
    """Return the start timestamp of the interval with the given index."""
    return F.timestamp_seconds(index * seconds)


def interval_start(timestamp_col: str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its UTC-aligned interval of ``seconds``."""
    return interval_index_to_timestamp(interval_index(timestamp_col, seconds), seconds)


def utc_date(timestamp_col: str) -> Column:
    """Return the calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(
        interval_index(timestamp_col, SECONDS_PER_DAY).cast("int")
    )


def _period_number(step_col: str, period_hours: int) -> Column:
    return F.expr(f"int(floor((bigint({step_col}) - 1) / {period_hours}) + 1)")
