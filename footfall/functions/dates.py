"""Date and time column expressions.

Times are local and timezone-naive. Operators represent them as a date plus a second of day, so results are
independent of the session time zone and daylight saving time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def parse_compact_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` string as a date."""
    year, month, day = (
        F.substring(text, start, length).cast("int")
        for start, length in ((1, 4), (5, 2), (7, 2))
    )
    return F.make_date(year, month, day)


def start_of_week(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def epoch_day(date_col: str = "dt") -> Column:
    """Return days since the Unix epoch, for window frames that span calendar days rather than rows."""
    return F.unix_date(F.col(date_col).cast("date"))


def epoch_second(second_col: str = "second", date_col: str = "dt") -> Column:
    """Combine a date and a second of day into local epoch seconds, which are comparable across days."""
    return epoch_day(date_col).cast("long") * SECONDS_PER_DAY + F.col(second_col)


def second_of_day(timestamp: Column) -> Column:
    """Return a timestamp's whole seconds since midnight."""
    return F.hour(timestamp) * 3600 + F.minute(timestamp) * 60 + F.second(timestamp)


def timestamp_from_second(second: Column | str, date_col: str = "dt") -> Column:
    """Build a timezone-naive timestamp from a date and an offset in seconds from midnight."""
    return F.timestamp_add(
        "SECOND", second, F.col(date_col).cast("date").cast("timestamp_ntz")
    )


def arrived_after(hours: int) -> Column:
    """Check whether a page view was received at least ``hours`` hours after the start of its partition date."""
    return F.col("received_at") >= timestamp_from_second(F.lit(hours * 3600))


def recency_segment(last_visit: Column, as_of_date: Column, active_days: int) -> Column:
    """Classify a visitor as ``new`` (no prior visit), ``return`` (last seen over ``active_days`` ago) or ``active``."""
    is_lapsed = last_visit < F.date_sub(as_of_date.cast("date"), active_days)
    return (
        F.when(last_visit.isNull(), "new").when(is_lapsed, "return").otherwise("active")
    )
