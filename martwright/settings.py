"""Business settings, read from the session so that ``spark-submit --conf`` can override them."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from martwright.models.calendar import Calendar

PREFIX = "spark.martwright."


@dataclass(frozen=True)
class Settings:
    """Settings that vary by deployment or run date.

    Attributes:
        calendar: the range of the date dimension; orders outside it get no date key.
        today: the reference date for recency. It is configured rather than read from the system
            clock, so that rebuilds are reproducible.
        trigger_interval: how often streaming jobs poll for new input, such as ``"1 minute"``.
            If unset, they process the available input and stop.
        files_per_batch: how many pending files a stream reads from each source per micro-batch.
        batches_grow: whether micro-batches may exceed ``files_per_batch`` for a source with many
            files. Enabled unless that limit is set explicitly.
    """

    calendar: Calendar = Calendar(date(2024, 1, 1), date(2026, 12, 31))
    today: date = date(2026, 6, 1)
    trigger_interval: str | None = None
    files_per_batch: int = 8
    batches_grow: bool = True

    @classmethod
    def of(cls, spark: SparkSession) -> "Settings":
        """Return the defaults, overridden by the session's ``spark.martwright.*`` options."""

        def get_option(option: str) -> str | None:
            return spark.conf.get(PREFIX + option, None)

        def get_date(option: str, default: date) -> date:
            return date.fromisoformat(get_option(option) or default.isoformat())

        return cls(
            calendar=Calendar(
                get_date("calendarStart", cls.calendar.start),
                get_date("calendarEnd", cls.calendar.end),
            ),
            today=get_date("today", cls.today),
            trigger_interval=get_option("triggerInterval"),
            files_per_batch=int(get_option("filesPerBatch") or cls.files_per_batch),
            batches_grow=not get_option("filesPerBatch"),
        )
