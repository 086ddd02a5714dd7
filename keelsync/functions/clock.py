"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

`date_trunc`, `date_format` and `timestampdiff` convert through the session time zone, which shifts
timestamps that fall in a DST gap. These helpers avoid that conversion.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelsync.functions.columns import as_column

_MINUTE = timedelta(minutes=1)
_DAY = timedelta(days=1)


def timestamp_literal(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def date_literal(value: date | None) -> Column:
    """Return a date literal. Plain `F.lit` uses Java's legacy calendar, which lacks some dates."""
    return F.lit(value and value.isoformat()).cast("date")


def date_of(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as YYYY-MM-DD HH:MM:SS.ffffff, always with six fractional digits."""
    parts = F.split(as_column(timestamp).cast("string"), r"\.")
    return F.concat_ws(
        ".", parts[0], F.rpad(F.coalesce(F.get(parts, 1), F.lit("")), 6, "0")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in seconds, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast("double")


def window_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the inclusive start of the tumbling window that contains `timestamp`."""
    if duration < _MINUTE or duration % _MINUTE or _DAY % duration:
        raise ValueError(
            f"a clock window must be whole minutes that divide a day, not {duration}"
        )
    minute_of_day = F.hour(timestamp) * 60 + F.minute(timestamp)
    start_minute = minute_of_day - minute_of_day % (duration // _MINUTE)
    return date_of(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        mins=start_minute
    )
