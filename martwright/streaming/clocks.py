"""Watermark protection against browser clock skew.

A watermark tracks the maximum event time, so one event dated a year ahead would cause a year of
on-time events to be treated as late. Each event time is therefore validated against its arrival time
in the collector's log or, if the event is not in the log, against the rest of the traffic.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import DAY, to_micros, time_bucket, ntz_to_utc
from martwright.operators.broadcasts import prefilter_by_keys
from martwright.storage.scratch import Materializer
from martwright.storage.warehouse import Transaction

MISDATED_EVENTS = "quarantine.misdated_events"
DISCARDED_COUNTS = "audit.discarded_events"

# How far a browser's clock may run ahead of the collector's.
CLOCK_SKEW_TOLERANCE = timedelta(minutes=5)

# After a gap in traffic, a jump in event time is accepted only if at least this many browsers
# confirm it and they make up at least this share of the batch.
MIN_QUORUM_BROWSERS = 3
MIN_QUORUM_SHARE = 0.01

# Warehouse progress keys: the maximum event time accepted, and the maximum event time released to
# the watermark.
_MAX_ACCEPTED_TIME_KEY = "newest-timely-event"
_MAX_RELEASED_TIME_KEY = "newest-released-event"


def timely_events(
    transaction: Transaction,
    events: DataFrame,
    deliveries: DataFrame,
    allowed_lateness: timedelta,
    materialize: Materializer,
) -> DataFrame:
    """Return a batch's deduplicated events, excluding future-dated and late ones.

    Future-dated events are quarantined. An event is late if its time is more than ``allowed_lateness``
    behind its logged arrival or the event time last recorded by :func:`mark_events_released`, so
    lateness does not depend on how a backlog is split into batches. Each batch appends both counts
    to :data:`DISCARDED_COUNTS`.
    """
    max_accepted_time, max_released_time = map(
        transaction.progress.get, (_MAX_ACCEPTED_TIME_KEY, _MAX_RELEASED_TIME_KEY)
    )
    event_time = F.unix_micros("event_timestamp")
    is_late = event_time < F.greatest(
        "arrival", F.lit(max_released_time).cast("bigint")
    ) - to_micros(allowed_lateness)
    if max_released_time is not None:
        cutoff = datetime(1970, 1, 1) + timedelta(
            microseconds=max(max_released_time - to_micros(allowed_lateness), 0)
        )
        deliveries = deliveries.filter(f"arrived_at >= TIMESTAMP_NTZ '{cutoff}'")
    first_arrival = F.unix_micros(ntz_to_utc(F.min("arrived_at"))).alias("arrival")
    # Shuffle each side once by event ID and reuse that partitioning for deduplication and the join.
    batch_deliveries = prefilter_by_keys(
        deliveries, events.select("event_id")
    ).repartition("event_id")
    arrivals = batch_deliveries.groupBy("event_id").agg(first_arrival)
    events_with_arrival = materialize(
        events.repartition("event_id").distinct().join(arrivals, "event_id", "left")
    )

    by_day = events_with_arrival.groupBy(time_bucket("event_timestamp", DAY))
    browsers_per_day = dict(by_day.agg(F.count_distinct("anonymous_id")).collect())
    last_day = _find_latest_plausible_day(
        browsers_per_day,
        max_accepted_time and max_accepted_time // to_micros(DAY),
        allowed_lateness.days + 1,
    )
    max_plausible_time = F.coalesce("arrival", F.lit((last_day + 1) * to_micros(DAY)))
    is_future_dated = event_time > max_plausible_time + to_micros(CLOCK_SKEW_TOLERANCE)
    discard_reason = F.when(is_future_dated, "misdated").when(is_late, "overdue")
    classified_events = events_with_arrival.withColumn("reason", discard_reason)

    accepted_events = classified_events.filter("reason IS NULL").select(*events.columns)
    discard_counts = (
        classified_events.groupBy("reason")
        .agg(F.count("*").alias("event_count"))
        .dropna()
    )
    transaction.append(DISCARDED_COUNTS, discard_counts)
    transaction.append(
        MISDATED_EVENTS,
        events_with_arrival.filter(is_future_dated).select(*events.columns),
    )
    (new_max_time,) = accepted_events.select(
        F.greatest(F.max(event_time), F.lit(max_accepted_time).cast("bigint"))
    ).first()
    if new_max_time is not None:
        transaction.progress[_MAX_ACCEPTED_TIME_KEY] = new_max_time
    return accepted_events


def mark_events_released(transaction: Transaction) -> None:
    """Record that all events accepted so far are about to be released to the watermark."""
    if transaction.progress.get(_MAX_ACCEPTED_TIME_KEY) != transaction.progress.get(
        _MAX_RELEASED_TIME_KEY
    ):
        transaction.progress[_MAX_RELEASED_TIME_KEY] = transaction.progress[
            _MAX_ACCEPTED_TIME_KEY
        ]


def _find_latest_plausible_day(
    browsers_per_day: Mapping[int, int], accepted_day: int | None, max_gap_days: int
) -> int:
    """Return the last day before a gap that exceeds ``max_gap_days`` and lacks a browser quorum.

    The search starts at ``accepted_day``, or at the batch's median day if that is None.
    """
    total = remaining = sum(browsers_per_day.values())
    for day in sorted(browsers_per_day):
        has_quorum = remaining >= max(MIN_QUORUM_BROWSERS, MIN_QUORUM_SHARE * total)
        remaining -= browsers_per_day[day]
        if accepted_day is None:
            accepted_day = day if 2 * remaining <= total else None
        elif day - accepted_day <= max_gap_days or has_quorum:
            accepted_day = max(accepted_day, day)
    return accepted_day or 0
