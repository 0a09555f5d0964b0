"""Validity periods and point-in-time joins for versioned (SCD Type 2) tables at daily grain."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.skew import HotKeys


@dataclass(frozen=True)
class ValidityPeriods:
    """The key and validity columns of a versioned table.

    Both bounds are inclusive, and a null bound is open-ended.
    """

    key: str
    valid_from: str
    valid_to: str

    def close(self, period_starts: DataFrame) -> DataFrame:
        """End each period on the day before the key's next period starts.

        ``period_starts`` must have one row per key and day, which also bounds each window partition.
        """
        next_start = F.lead(self.valid_from).over(
            Window.partitionBy(self.key).orderBy(self.valid_from)
        )
        return period_starts.withColumn(self.valid_to, F.date_sub(next_start, 1))

    def hold(self, day: Column) -> Column:
        """Return whether a row's period contains ``day``. A null day precedes all other dates."""
        has_started = F.col(self.valid_from).isNull() | (F.col(self.valid_from) <= day)
        return has_started & F.coalesce(day <= F.col(self.valid_to), F.lit(True))

    def look_up(
        self,
        facts: DataFrame,
        versions: DataFrame,
        key: str,
        day: str,
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Left join each fact to the versions of its key that are valid on its ``day``.

        This is an equi-join with the period as a residual filter. Hot keys are split by day, which
        spreads their facts across tasks and avoids comparing each fact with the key's full history.
        Unless ``hot_keys`` is given, the fact keys are counted first to detect skew.
        """
        if hot_keys is None:
            hot_keys = HotKeys.of(facts, key)
        return hot_keys.left_join(
            facts,
            versions,
            keys=(key, self.key),
            spread_by=F.unix_date(day),
            reach=(F.unix_date(self.valid_from), F.unix_date(self.valid_to)),
            where=self.hold(F.col(day)),
        )

    def valid_at_starts(self, versions: DataFrame, day: str) -> DataFrame:
        """Return the versions that are valid on each of their key's start dates.

        Overlaps can only begin on those dates, so this finds them without comparing all version pairs.
        """
        start_dates = versions.select(
            F.col(self.key).alias("_start_key"), F.col(self.valid_from).alias(day)
        ).distinct()
        condition = (F.col("_start_key") == F.col(self.key)) & self.hold(F.col(day))
        return versions.join(start_dates, condition).drop("_start_key")

    def lowest_per_day(self, versions: DataFrame, value_column: str) -> DataFrame:
        """Flatten overlapping versions into one timeline per key, taking each day's minimum value.

        Every closed version must be followed by one that starts on the next day.

        A version cannot be the minimum once an open-ended version with a lower value has started.
        Pruning those first leaves few candidates, even for a key with many overlapping histories.
        """
        min_open_value = F.min(
            F.when(F.col(self.valid_to).isNull(), F.col(value_column))
        ).over(Window.partitionBy(self.key).orderBy(self.valid_from))
        candidates = (
            versions.groupBy(self.key, self.valid_from, self.valid_to)
            .agg(F.min(value_column).alias(value_column))
            .withColumn(
                "_can_win",
                F.coalesce(F.col(value_column) <= min_open_value, F.lit(True)),
            )
            .filter("_can_win")
        )
        start = F.col(self.valid_from)
        end_exclusive = F.date_add(self.valid_to, 1)
        bounds = F.when(end_exclusive.isNull(), F.array(start)).otherwise(
            F.array(start, end_exclusive)
        )
        change_dates = candidates.select(
            F.col(self.key).alias("_turn_key"), F.explode(bounds).alias("_turn")
        ).distinct()
        condition = (F.col("_turn_key") == F.col(self.key)) & self.hold(F.col("_turn"))
        return self.close(
            candidates.join(change_dates, condition)
            .groupBy(self.key, F.col("_turn").alias(self.valid_from))
            .agg(F.min(value_column).alias(value_column))
        )
