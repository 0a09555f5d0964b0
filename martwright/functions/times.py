"""UTC date and time bucket helpers, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName, as_column

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the timestamp's bucket index since the epoch. ``width`` must be whole seconds."""
    return F.floor(F.unix_seconds(timestamp) / width.total_seconds())


def shift(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add a fixed duration. Unlike a day interval, it is unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_micros(time_bucket(timestamp, HOUR) * to_micros(HOUR))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(timestamp), "month")


def ntz_to_utc(timestamp_ntz: ColumnOrName) -> Column:
    """Interpret a timestamp without time zone as UTC."""
    return F.concat(as_column(timestamp_ntz).cast("string"), F.lit("Z")).cast(
        "timestamp_ltz"
    )


def utc_midnight(day: date) -> Column:
    """Return the timestamp of midnight UTC at the start of the given date."""
    return F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp_ltz")


def literal_date(day: date) -> Column:
    """Return a date literal, avoiding conversion through the system time zone."""
    return F.lit(day.isoformat()).cast("date")


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to an integer key in YYYYMMDD format."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("bigint")


def date_from_key(key: str) -> Column:
    """Convert a :func:`date_key` back to a date."""
    return F.expr(f"make_date({key} DIV 10000, {key} DIV 100 % 100, {key} % 100)")


def sunday_week(day: ColumnOrName) -> Column:
    """Return the week of the year, 0 to 53, where week 1 begins on the year's first Sunday."""
    return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7)
