"""Time columns.  Event times are TIMESTAMP_NTZ (wall time); periods are dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

from periodclose.config import RUN_DAYS, RUN_FIRST_HOUR, RUN_LAST_HOUR

_TS_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def as_timestamp(value: dt.datetime | str | Column) -> Column:
    """A TIMESTAMP_NTZ column from a Python datetime, ISO text or a Column."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    # As text: a Python datetime literal would shift with the machine's time zone.
    return F.lit(value.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def snapshot_hour(ts) -> Column:
    """Truncate to the full hour, keeping the zone-less type."""
    return F.date_trunc("hour", _col(ts)).cast("timestamp_ntz")


def month_floor(d) -> Column:
    """First day of the month."""
    return F.trunc(_col(d), "month")


def parse_timestamp(text) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' (or with 'T' for the blank); anything else is null."""
    text = _col(text)
    normal = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8))
    parsed = F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    return F.when(text.rlike(_TS_TEXT), parsed)


def parse_date(text) -> Column:
    """Parse 'YYYY-MM-DD'; anything else is null."""
    text = _col(text)
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def iso_weekday(ts) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(_col(ts)) + 1


def in_run_window(ts, days=RUN_DAYS, first_hour: int = RUN_FIRST_HOUR,
                  last_hour: int = RUN_LAST_HOUR) -> Column:
    """True on the given ISO weekdays between first_hour:00:00 and last_hour:59:59."""
    ts = _col(ts)
    return iso_weekday(ts).isin(list(days)) & F.hour(ts).between(first_hour, last_hour)


def elapsed_days(start, end) -> Column:
    """(end - start) in fractional days, from microseconds."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(_MICROS_PER_DAY)


def elapsed_hours(start, end) -> Column:
    """(end - start) in fractional hours, from microseconds."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(_MICROS_PER_HOUR)
