"""The date dimension."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.times import date_key, literal_date, sunday_week

_SUNDAY, _SATURDAY = 1, 7


@dataclass(frozen=True)
class Calendar:
    """The date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def bounds(self) -> tuple[Column, Column]:
        """Return the first and last dates of the calendar, both inclusive."""
        return literal_date(self.start), literal_date(self.end - timedelta(days=1))

    def holds(self, day: Column) -> Column:
        """Check whether a date is in the calendar. The range has no gaps, so no join is needed."""
        return day.between(*self.bounds())

    def key(self, day: Column) -> Column:
        """Return the date dimension key for a date, or null if it is out of range."""
        return F.when(self.holds(day), date_key(day))


def build_date_dimension(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Return one row per calendar day. Weeks start on Sunday, which is day 1 of the week."""
    day = F.col("date_day")
    return (
        spark.range(0, 1, numPartitions=1)
        .select(F.explode(F.sequence(*calendar.bounds())).alias("date_day"))
        .select(
            day,
            date_key(day).alias("date_key"),
            F.year(day).cast("bigint").alias("year"),
            F.quarter(day).cast("bigint").alias("quarter"),
            F.month(day).cast("bigint").alias("month"),
            F.date_format(day, "MMMM").alias("month_name"),
            sunday_week(day).alias("week_of_year"),
            F.dayofweek(day).cast("bigint").alias("day_of_week"),
            F.date_format(day, "EEEE").alias("day_name"),
            F.dayofmonth(day).cast("bigint").alias("day_of_month"),
            F.dayofweek(day).isin(_SUNDAY, _SATURDAY).alias("is_weekend"),
        )
    )
