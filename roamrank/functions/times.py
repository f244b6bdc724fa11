"""Date and time bucketing expressions, all independent of the session time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six-hour buckets, starting at midnight.
TIMES_OF_DAY = ("night", "morning", "afternoon", "evening")
# Day numbers as returned by ``dayofweek``.
SUNDAY, WEDNESDAY, SATURDAY = 1, 4, 7

SECONDS_PER_DAY = 86_400


def time_of_day(time: Column | str) -> Column:
    """Return the time-of-day bucket of a wall-clock timestamp, or null if the input is null."""
    return F.get(F.lit(list(TIMES_OF_DAY)), (F.hour(time) / 6).cast("int"))


def date_of(time: str) -> Column:
    return F.col(time).cast("date")


def month_label(time: str) -> Column:
    """Format a date or wall-clock timestamp as ``yyyy-MM``."""
    return F.substring_index(date_of(time).cast("string"), "-", 2)


def truncate_to_hour(time: str) -> Column:
    """Truncate a wall-clock timestamp to the hour, even within a daylight saving gap."""
    midnight = date_of(time).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(time))


def utc_year(epoch_seconds: str) -> Column:
    """Return the UTC year of a Unix timestamp."""
    epoch_days = F.floor(F.col(epoch_seconds) / SECONDS_PER_DAY).try_cast("int")
    return F.year(F.date_add(F.lit(datetime.date(1970, 1, 1)), epoch_days))
