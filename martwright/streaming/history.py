"""Stream history, stored in date-partitioned tables.

A watermark bounds a stream's state by discarding late rows. Jobs that must process arbitrarily late
rows store their history here instead. A batch reads only the date partitions that it touches. Their
files are sorted by time, so Parquet statistics also let Spark skip the other hours.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import HOUR, time_bucket, utc_date
from martwright.operators.broadcasts import prefilter_by_keys
from martwright.operators.frames import union_all
from martwright.storage.scratch import Materializer
from martwright.storage.tables import Layout
from martwright.storage.warehouse import Snapshot, Transaction

# Keeps the time range predicate small enough to be pushed down to the Parquet reader unchanged.
MAX_TIME_RANGES = 16


@dataclass(frozen=True)
class Hours:
    """Hourly buckets in ascending order, expressed as hours since the Unix epoch."""

    numbers: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, time_col: str) -> "Hours":
        """Return the hours present in ``time_col``. Only distinct hours are collected to the driver."""
        return cls(
            sorted(df.select(F.collect_set(time_bucket(time_col, HOUR))).first()[0])
        )

    def widened(self, before: int, after: int) -> "Hours":
        """Return a copy with each hour padded by the given number of hours before and after."""
        return Hours(
            sorted(
                {
                    hour + offset
                    for hour in self.numbers
                    for offset in range(-before, after + 1)
                }
            )
        )

    def days(self) -> list[str]:
        """Return the distinct dates of these hours, formatted as Spark partition values."""
        days = (
            str(np.datetime64(day, "D"))
            for day in sorted({hour // 24 for hour in self.numbers})
        )
        return [day if len(day) == len("YYYY-MM-DD") else f"+{day}" for day in days]

    def spans(self) -> list[tuple[int, int]]:
        """Group the hours into at most ``MAX_TIME_RANGES`` inclusive ranges, split at the widest gaps."""
        hours = list(self.numbers)
        gaps = [
            (before, after) for before, after in pairwise(hours) if after - before > 1
        ]
        widest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_TIME_RANGES - 1]
        )
        starts = hours[:1] + [after for _, after in widest_gaps]
        ends = [before for before, _ in widest_gaps] + hours[-1:]
        return list(zip(starts, ends))

    def meet(self, start_col: str, end_col: str) -> Column:
        """Return a predicate for whether the interval between two columns overlaps :meth:`spans`."""
        overlaps = [
            f"{end_col} >= {_hour_to_timestamp_sql(first)} AND {start_col} < {_hour_to_timestamp_sql(last + 1)}"
            for first, last in self.spans()
        ]
        return F.expr(" OR ".join(overlaps) or "false")


@dataclass(frozen=True)
class HistoryTable:
    """An append-only table, deduplicated by ``id`` and partitioned by ``day``, the UTC date of ``time``."""

    table: str
    id: tuple[str, ...] = ("event_id",)
    time: str = "event_timestamp"
    day: str = "event_date"

    def declare(self, transaction: Transaction, template_df: DataFrame) -> None:
        """Create the table if it does not exist, deriving its schema from ``template_df``."""
        layout = Layout(partition_by=self.day, order_by=(self.time,))
        transaction.declare(self.table, self._dated(template_df).schema, layout)

    def during(self, snapshot: Snapshot, hours: Hours) -> DataFrame:
        """Return the rows in the given hours. Other rows from the same days may be included."""
        return snapshot.read(self.table, hours.days()).filter(
            hours.meet(self.time, self.time)
        )

    def unseen(self, snapshot: Snapshot, df: DataFrame, hours: Hours) -> DataFrame:
        """Return the deduplicated rows in ``hours`` that are not yet stored, with the date column.

        Rows with the same ID must be exact duplicates, so an earlier delivery is always in the same hour.
        """
        return self._missing_from(self.during(snapshot, hours), df)

    def add(self, transaction: Transaction, df: DataFrame, hours: Hours) -> DataFrame:
        """Append the :meth:`unseen` rows and return their stored copy."""
        self.declare(transaction, df)
        return transaction.append(self.table, self.unseen(transaction, df, hours))

    def add_among(
        self,
        transaction: Transaction,
        df: DataFrame,
        hours: Hours,
        lookup_hours: Hours,
        materialize: Materializer,
    ) -> tuple[DataFrame, DataFrame]:
        """Append like :meth:`add`, returning the existing rows in ``lookup_hours`` and the new rows.

        ``lookup_hours`` must include ``hours``. Partition listings go through the driver, so one
        listing is reused for both, and the new rows are read from a copy outside the table.
        """
        self.declare(transaction, df)
        existing_rows = self.during(transaction, lookup_hours)
        new_rows = materialize(
            self._missing_from(
                existing_rows.filter(hours.meet(self.time, self.time)), df
            )
        )
        transaction.extend(self.table, new_rows)
        return existing_rows, new_rows

    def _missing_from(self, existing_rows: DataFrame, df: DataFrame) -> DataFrame:
        """Deduplicate within the batch and against existing rows in a single aggregation."""
        existing_ids = prefilter_by_keys(existing_rows, df.select(*self.id)).select(
            *self.id, F.lit(True).alias("_seen")
        )
        value_aggs = [
            F.first(name).alias(name) for name in df.columns if name not in self.id
        ]
        by_id = union_all([df, existing_ids]).groupBy(*self.id)
        deduplicated_df = by_id.agg(F.count("_seen").alias("_seen"), *value_aggs)
        return self._dated(deduplicated_df.filter("_seen = 0").select(*df.columns))

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.day, utc_date(self.time))


def _hour_to_timestamp_sql(hour: int) -> str:
    return f"timestamp_seconds({hour * 3600})"
