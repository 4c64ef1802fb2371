"""Date helpers for jobs. Jobs take their dates as parameters, so every run is reproducible."""

from datetime import date, datetime, time, timedelta

DEFAULT_TODAY = date(2025, 6, 30)
DEFAULT_HISTORY_START = date(2025, 2, 1)
RUN_TIME_OF_DAY = time(23, 0)

RECENT_DAYS = 30
QUARTER_DAYS = 90


def days_before(day: date, days: int) -> date:
    return day - timedelta(days=days)


def days_after(day: date, days: int) -> date:
    return day + timedelta(days=days)


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` to ``end``, inclusive."""
    return [days_after(start, offset) for offset in range((end - start).days + 1)]


def midnight(day: date) -> datetime:
    return datetime.combine(day, time.min)


def end_of_day(day: date) -> datetime:
    """Return the last instant of ``day``."""
    return datetime.combine(day, time.max)


def run_time(today: date) -> datetime:
    """Return the ``_loaded_at`` timestamp for a run on ``today``."""
    return datetime.combine(today, RUN_TIME_OF_DAY)


def start_of_week(day: date) -> date:
    return days_before(day, day.weekday())


def complete_week_bounds(history_start: date, today: date) -> tuple[date, date]:
    """Return the Mondays of the first and last complete weeks of history before ``today``."""
    return start_of_week(days_after(history_start, 6)), days_before(
        start_of_week(today), 7
    )
