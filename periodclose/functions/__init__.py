"""Column functions used by the closing jobs; all are built-in Spark expressions."""

from periodclose.functions.text import ascii_fold, channel_category, empty_to_null
from periodclose.functions.time import (
    as_timestamp, elapsed_days, elapsed_hours, in_run_window, iso_weekday,
    month_floor, parse_date, parse_timestamp, snapshot_hour,
)
from periodclose.functions.numbers import percent, strict_mean

__all__ = [
    "ascii_fold", "channel_category", "empty_to_null", "as_timestamp",
    "elapsed_days", "elapsed_hours", "in_run_window", "iso_weekday", "month_floor",
    "parse_date", "parse_timestamp", "snapshot_hour",
    "percent", "strict_mean",
]
