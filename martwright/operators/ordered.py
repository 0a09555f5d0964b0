"""Skew-resistant window functions over a key's full history.

``Window.partitionBy(key)`` sends all rows of a key to one task. That is the best plan for regular
keys, and :func:`compute_window_measures` uses it for them. A hot key's history is split into slices
instead: one window runs within each slice, another runs over one summary row per slice, and each
slice is then combined with the carry-over from the others. Both paths give the same result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.operators.skew import HotKeys

_SLICE = "_slice"


class WindowMeasure(Protocol):
    """A window function that can be computed slice by slice."""

    def within(self, window: WindowSpec) -> Column:
        """Return the window expression for a single slice or an unsliced history."""

    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate that a slice contributes to the other slices."""

    def across(self, summary_column: str, window: WindowSpec) -> Column:
        """Return the carry-over from the other slices, computed from their summaries."""

    def combine(self, local_value: Column, carry: Column) -> Column:
        """Combine the slice-local value with the carry-over."""


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of a column up to and including the current row, treating nulls as 0."""

    column: str

    def within(self, window: WindowSpec) -> Column:
        return F.zeroifnull(
            F.sum(self.column).over(window.rowsBetween(Window.unboundedPreceding, 0))
        )

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.column)

    def across(self, summary_column: str, window: WindowSpec) -> Column:
        return F.sum(summary_column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, local_value: Column, carry: Column) -> Column:
        return local_value + F.zeroifnull(carry)


@dataclass(frozen=True)
class PreviousNonNull:
    """The nearest non-null value of a column before the current row."""

    column: str

    def within(self, window: WindowSpec) -> Column:
        return previous_non_null(self.column, window)

    def summary(self, sort_key: Column) -> Column:
        return last_value(self.column, sort_key)

    def across(self, summary_column: str, window: WindowSpec) -> Column:
        return previous_non_null(summary_column, window)

    def combine(self, local_value: Column, carry: Column) -> Column:
        return F.coalesce(local_value, carry)


@dataclass(frozen=True)
class NextNonNull:
    """The nearest non-null value of a column after the current row."""

    column: str

    def within(self, window: WindowSpec) -> Column:
        return next_non_null(self.column, window)

    def summary(self, sort_key: Column) -> Column:
        return first_value(self.column, sort_key)

    def across(self, summary_column: str, window: WindowSpec) -> Column:
        return next_non_null(summary_column, window)

    def combine(self, local_value: Column, carry: Column) -> Column:
        return F.coalesce(local_value, carry)


def compute_window_measures(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    slice_by: Column,
    measures: Mapping[str, WindowMeasure],
    drop_copies: bool = False,
) -> DataFrame:
    """Add one column per measure, computed over each key's rows in the given order.

    Args:
        df: the input. Its keys are counted first, so it should be cheap to compute.
        key: the column to partition by.
        order: the columns to sort by within each key.
        slice_by: a coarse bucketing of the sort order, such as the hour of a timestamp. It must be
            non-null and non-decreasing in that order.
        measures: the measures to add, keyed by output column name.
        drop_copies: whether to deduplicate rows first. Rows that match on the last column of
            ``order`` must then be exact duplicates.
    """
    hot_keys = HotKeys.of(df, key)
    key_window = Window.partitionBy(key).orderBy(*order)
    regular_df = df.filter(~hot_keys.include(key))
    if drop_copies:
        regular_df = drop_adjacent_duplicates(regular_df, order[-1], key_window)
    regular_df = with_window_measures(regular_df, key_window, measures)
    if not hot_keys:
        return regular_df

    hot_df = df.filter(hot_keys.include(key))
    if drop_copies:
        hot_df = hot_df.distinct()
    hot_df = hot_df.withColumn(_SLICE, slice_by)
    summaries = hot_df.groupBy(key, _SLICE).agg(*slice_aggregates(order, measures))
    summary_window = Window.partitionBy(key).orderBy(_SLICE)
    hot_df = with_sliced_measures(
        hot_df, summaries, [key, _SLICE], order, summary_window, measures
    )
    return regular_df.unionByName(hot_df.drop(_SLICE))


def drop_adjacent_duplicates(
    df: DataFrame, id_column: str, window: WindowSpec
) -> DataFrame:
    """Deduplicate by ID, reusing the sort of a window in which duplicates are adjacent."""
    is_duplicate = F.lag(id_column).over(window).eqNullSafe(F.col(id_column))
    return (
        df.withColumn("_is_copy", is_duplicate).filter("NOT _is_copy").drop("_is_copy")
    )


def with_window_measures(
    df: DataFrame, window: WindowSpec, measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    """Add the measures as plain window functions."""
    return df.select(
        "*", *[measure.within(window).alias(name) for name, measure in measures.items()]
    )


def slice_aggregates(
    order: Sequence[str], measures: Mapping[str, WindowMeasure]
) -> list[Column]:
    """Return the per-slice aggregates required by :func:`with_sliced_measures`."""
    return [
        measure.summary(F.struct(*order)).alias(_carry_column_name(name))
        for name, measure in measures.items()
    ]


def with_sliced_measures(
    df: DataFrame,
    summaries: DataFrame,
    slice_keys: Sequence[str],
    order: Sequence[str],
    summary_window: WindowSpec,
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Add the measures to sliced rows, along with any other columns of their slice summary.

    Args:
        df: the sliced rows.
        summaries: one row per slice, with its :func:`slice_aggregates`.
        slice_keys: the columns that identify a slice in both DataFrames.
        order: the columns to sort by within each slice.
        summary_window: the window that orders the slices of one history.
        measures: the measures to add, keyed by output column name.
    """
    # A single struct key makes the join null-safe and lets it reuse the window's shuffle.
    slice_id = F.struct(*slice_keys)
    df = with_window_measures(
        df.withColumn("_place", slice_id),
        Window.partitionBy("_place").orderBy(*order),
        measures,
    )
    for name, measure in measures.items():
        summaries = summaries.withColumn(
            _carry_column_name(name),
            measure.across(_carry_column_name(name), summary_window),
        )
    df = df.join(
        summaries.withColumn("_place", slice_id).drop(*slice_keys), "_place", "left"
    )
    for name, measure in measures.items():
        df = df.withColumn(
            name, measure.combine(F.col(name), F.col(_carry_column_name(name)))
        )
    return df.drop("_place", *map(_carry_column_name, measures))


def previous_non_null(column: str, window: WindowSpec) -> Column:
    """Return the window's nearest non-null value before the current row."""
    return F.expr(f"lag(`{column}`) IGNORE NULLS").over(window)


def next_non_null(column: str, window: WindowSpec) -> Column:
    """Return the window's nearest non-null value after the current row.

    ``first`` over the following rows gives the same result, but rescans them for every row.
    """
    return F.expr(f"lead(`{column}`) IGNORE NULLS").over(window)


def first_value(column: str, sort_key: Column) -> Column:
    """Aggregate to the non-null value with the lowest sort key."""
    return F.min_by(column, F.when(F.col(column).isNotNull(), sort_key))


def last_value(column: str, sort_key: Column) -> Column:
    """Aggregate to the non-null value with the highest sort key."""
    return F.max_by(column, F.when(F.col(column).isNotNull(), sort_key))


def _carry_column_name(name: str) -> str:
    return f"_outside_{name}"
