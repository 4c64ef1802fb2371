"""Date/time expressions over UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    floor,
    hour,
    lit,
    make_dt_interval,
    make_interval,
    minute,
    month,
    second,
    sequence,
    trunc,
    unix_date,
    weekday,
    when,
    year,
)

from orgpulse.functions.basics import ColumnOrName, column


def timestamp_literal(value: datetime) -> Column:
    return lit(value.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    return make_dt_interval(days=lit(duration.days), secs=lit(duration.seconds))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (column(end) - column(start)).cast("decimal(20,6)").cast("double")


def date_of(timestamp: ColumnOrName) -> Column:
    return column(timestamp).cast("date")


def hour_start(timestamp: ColumnOrName) -> Column:
    return date_of(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))


def month_start(day: ColumnOrName) -> Column:
    return trunc(day, "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return 12 * (year(end) - year(start)) + month(end) - month(start)


def time_bucket(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the bucket containing ``timestamp``, for a whole-second ``duration``."""
    hours = unix_date(date_of(timestamp)).cast("long") * 24 + hour(timestamp)
    seconds = (hours * 60 + minute(timestamp)) * 60 + second(timestamp)
    return floor(seconds / (duration // timedelta(seconds=1)))


def date_series(start: ColumnOrName, end: ColumnOrName, step_days: int = 1) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if ``start > end``."""
    step = make_interval(days=lit(step_days))
    return when(column(start) <= column(end), sequence(start, end, step))
