"""Date and time arithmetic on TIMESTAMP_NTZ values. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_format,
    dayofmonth,
    dayofweek,
    expr,
    format_string,
    hour,
    lit,
    minute,
    month,
    rpad,
    second,
    trunc,
    weekday,
    year,
)

SECONDS_PER_DAY = 86400


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; `lit` would interpret the value in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def hours_interval(hours: int) -> Column:
    return expr(f"INTERVAL {hours} HOURS")


def _interval_between(start: Column | str, end: Column | str) -> Column:
    start, end = (
        col(value) if isinstance(value, str) else value for value in (start, end)
    )
    return end - start


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to decimal seconds with microsecond precision."""
    return interval.cast("decimal(20,6)")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return interval_to_seconds(_interval_between(start, end))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed, unrounded difference in days of 86400 seconds."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def duration_days(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration in days as stored in fact tables: two decimal places, ties away from zero.

    Every rounding boundary is a whole second (432 s is 0.005 days), so fractional seconds can be
    truncated first. Uses integer division because floating-point error can round ties the wrong way.
    """
    whole_seconds = _interval_between(start, end).cast("long")
    step_seconds = SECONDS_PER_DAY // 100
    half_steps, full_steps = (
        call_function("div", whole_seconds, lit(divisor))
        for divisor in (step_seconds // 2, step_seconds)
    )
    return ((half_steps - full_steps).cast("decimal(10,0)") * expr("0.01BD")).cast(
        "decimal(10,2)"
    )


def truncate_to_day(timestamp: str) -> Column:
    return col(timestamp).cast("date")


def truncate_to_month(timestamp: str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(timestamp), "month")


def day_key(day: Column) -> Column:
    """Return the date dimension's surrogate key: the date as a yyyyMMdd integer."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def day_of_week(day: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def is_weekend(day: Column) -> Column:
    return weekday(day) >= 5


def month_name(day: Column) -> Column:
    """Return the English month name, right-padded with spaces to the longest name's length."""
    return rpad(date_format(day, "MMMM"), 9, " ")


def day_name(day: Column) -> Column:
    """Return the English weekday name, right-padded with spaces to the longest name's length."""
    return rpad(date_format(day, "EEEE"), 9, " ")


def time_of_day(timestamp: Column | str) -> Column:
    """Format the time as HH:mm:ss. `date_format` would shift times that fall in a daylight-saving gap."""
    return format_string(
        "%02d:%02d:%02d", hour(timestamp), minute(timestamp), second(timestamp)
    )
