"""Sessionization by inactivity gap, without sorting a hot key's events in a single task.

Time is divided into buckets ("cells") as wide as the gap. A key's events in one cell always belong
to the same session, so they can be aggregated to a single row. Only those rows are sorted, and a
30-minute gap yields at most 48 per key per day, regardless of event volume.

Jobs that need only per-session minima and maxima work on cells alone and shuffle no events.
Jobs that need individual events use :meth:`Sessionizer.assign` or :meth:`Sessionizer.summarize`,
which shuffle the events of regular keys once and process hot keys by cell.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.functions.times import shift, time_bucket
from martwright.operators import ordered
from martwright.operators.frames import prevent_filter_pushdown, union_all
from martwright.operators.ordered import WindowMeasure
from martwright.operators.skew import HotKeys


@dataclass(frozen=True)
class Sessionizer:
    """Splits each key's events into sessions wherever consecutive events are more than ``gap`` apart.

    Events with a null key or timestamp are dropped. ``event_id`` breaks timestamp ties, and rows
    with the same ID must be duplicates of the same event.
    """

    key: str
    time: str
    event_id: str
    gap: timedelta

    def assign(self, events: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Deduplicate events and add ``session_start``, ``session_no`` and the measures.

        Measures are computed over the ordered events of a session and reset for each session.
        """
        return union_all(self._assign_in_parts(events, measures))

    def summarize(
        self, events: DataFrame, *aggregates: Column, **measures: WindowMeasure
    ) -> DataFrame:
        """Aggregate the output of :meth:`assign` per session, reusing its shuffle."""
        return union_all(
            part.groupBy(self.key, "session_start").agg(*aggregates)
            for part in self._assign_in_parts(events, measures)
        )

    def spans(
        self, events: DataFrame, *aggregates: Column, by: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate events per key, ``cell`` and ``by``, adding ``first_at`` and ``last_at``."""
        return self._spans(self._with_cell(self._placed(events)), aggregates, by)

    def link(self, spans: DataFrame) -> DataFrame:
        """Add ``session_start`` and ``session_no`` to spans of continuous activity.

        Spans may overlap, so stored sessions can be linked with the cells of late-arriving events.
        """
        key_window = Window.partitionBy(self.key).orderBy("first_at", "last_at")
        active_until = F.max("last_at").over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._number(
            spans.withColumn("_active_until", active_until), "first_at", key_window
        )

    def cells(self, events: DataFrame, *aggregates: Column) -> DataFrame:
        """Return one row per key and cell, with the aggregates and the cell's session."""
        return self.link(self.spans(events, *aggregates))

    def label(self, spans: DataFrame) -> DataFrame:
        """Add ``session_start`` to spans, allowing multiple spans per cell."""
        cell_keys = [self.key, "cell"]
        cells = spans.groupBy(*cell_keys).agg(
            F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
        )
        return spans.join(
            self.link(cells).select(*cell_keys, "session_start"), cell_keys, "left"
        )

    def _assign_in_parts(
        self, events: DataFrame, measures: Mapping[str, WindowMeasure]
    ) -> list[DataFrame]:
        hot_keys = HotKeys.of(events.filter(F.col(self.key).isNotNull()), self.key)
        is_hot = hot_keys.include(self.key)
        events = self._placed(events)
        parts = [self._assign_by_key(events.filter(~is_hot), measures)]
        if hot_keys:
            parts.append(self._assign_by_cell(events.filter(is_hot), measures))
        return parts

    def _assign_by_key(
        self, events: DataFrame, measures: Mapping[str, WindowMeasure]
    ) -> DataFrame:
        key_window = Window.partitionBy(self.key).orderBy(self.time, self.event_id)
        session_window = Window.partitionBy(self.key, "session_start").orderBy(
            self.time, self.event_id
        )
        with_previous = events.withColumns(
            {
                "_active_until": F.lag(self.time).over(key_window),
                "_previous_id": F.lag(self.event_id).over(key_window),
            }
        )
        deduplicated = with_previous.filter(
            ~F.col("_previous_id").eqNullSafe(F.col(self.event_id))
        )
        sessionized = self._number(
            deduplicated.drop("_previous_id"), self.time, key_window
        )
        return ordered.with_window_measures(sessionized, session_window, measures)

    def _assign_by_cell(
        self, events: DataFrame, measures: Mapping[str, WindowMeasure]
    ) -> DataFrame:
        # Deduplicate first, since a key may be hot because one event was redelivered many times.
        events = self._with_cell(events.distinct())
        order = [self.time, self.event_id]
        cells = self.link(
            self._spans(events, ordered.slice_aggregates(order, measures))
        )
        summary_window = Window.partitionBy(self.key, "session_start").orderBy("cell")
        with_measures = ordered.with_sliced_measures(
            events, cells, [self.key, "cell"], order, summary_window, measures
        )
        return with_measures.drop("cell", "first_at", "last_at")

    def _number(
        self, df: DataFrame, start_column: str, key_window: WindowSpec
    ) -> DataFrame:
        """Start a new session at each row that begins more than ``gap`` after ``_active_until``."""
        is_new_session = F.coalesce(
            F.col(start_column) > shift("_active_until", self.gap), F.lit(True)
        )
        new_session_start = F.when(is_new_session, F.col(start_column))
        running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumns(
            {
                "session_start": F.max(new_session_start).over(running_window),
                "session_no": F.count(new_session_start).over(running_window),
            }
        ).drop("_active_until")

    def _placed(self, events: DataFrame) -> DataFrame:
        has_key_and_time = F.col(self.key).isNotNull() & F.col(self.time).isNotNull()
        return prevent_filter_pushdown(events, self.time).filter(has_key_and_time)

    def _with_cell(self, events: DataFrame) -> DataFrame:
        return events.withColumn("cell", time_bucket(self.time, self.gap))

    def _spans(
        self, events: DataFrame, aggregates: Sequence[Column], by: Sequence[str] = ()
    ) -> DataFrame:
        return events.groupBy(self.key, "cell", *by).agg(
            F.min(self.time).alias("first_at"),
            F.max(self.time).alias("last_at"),
            *aggregates
        )
