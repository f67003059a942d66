"""UTC date and timestamp arithmetic on columns.

Everything is computed from the Unix epoch, so no result depends on the session's time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    format_string,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    transform,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from pulsemart.periods import DAY, QUARTER_HOUR

_SECONDS_PER_DAY = int(DAY.total_seconds())


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )


def day_start(day: Column | str) -> Column:
    """Return the timestamp at the start of a UTC day."""
    return timestamp_seconds(unix_date(day).cast("bigint") * _SECONDS_PER_DAY)


def month_start(moment: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(moment), "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def shift_timestamp(moment: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed offset."""
    return timestamp_micros(unix_micros(moment) + _to_microseconds(offset))


def floor_time(moment: Column | str, step: timedelta = QUARTER_HOUR) -> Column:
    """Round a timestamp down to a multiple of ``step``."""
    micros = unix_micros(moment)
    return timestamp_micros(micros - pmod(micros, lit(_to_microseconds(step))))


def ceil_time(moment: Column | str, step: timedelta = QUARTER_HOUR) -> Column:
    """Round a timestamp up to a multiple of ``step``."""
    micros = unix_micros(moment)
    return timestamp_micros(micros + pmod(-micros, lit(_to_microseconds(step))))


def timestamp_sequence(
    first: Column | str, last: Column | str, step: timedelta = QUARTER_HOUR
) -> Column:
    """Return a timestamp array from ``first`` through ``last``, or null if ``last`` is earlier."""
    start = unix_micros(first)
    stop = unix_micros(last)
    micros = sequence(start, stop, lit(_to_microseconds(step)))
    return when(start <= stop, transform(micros, timestamp_micros))


def minute_of_day(moment: Column | str) -> Column:
    """Return the number of whole minutes since UTC midnight."""
    return floor(pmod(unix_seconds(moment), lit(_SECONDS_PER_DAY)) / 60)


def hour_minute(moment: Column | str) -> Column:
    """Format the UTC time of day as ``HH:mm``."""
    minutes = minute_of_day(moment)
    return when(
        minutes.isNotNull(),
        format_string("%02d:%02d", floor(minutes / 60), minutes % 60),
    )
