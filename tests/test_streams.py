"""Test streaming jobs with simulated stops, restarts, redeliveries and late events."""

import time
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martwright.definitions import render_definition
from martwright.registry import all_jobs
from martwright.streaming import clocks, ingest, orders
from martwright.streaming.history import MAX_TIME_RANGES, Hours
from tests.expected import assert_matches_expected, assert_same_table, query
from tests.shop import NOON, at, customer, deliver, event, order, rows, tier

EXACT_STREAMS = (
    *("stream_csv_events", "stream_web_events_ingest", "stream_web_sessions"),
    *("stream_identity_map", "stream_traffic_hourly", "stream_fct_orders"),
    *("stream_checkout_order_match", "stream_abandoned_carts"),
)


@pytest.fixture
def run_on(spark, tmp_path, warehouse_dir):
    """Return a helper that appends source rows and resumes a streaming job."""

    def run_job(job_name: str, *events: dict, **tables: list[dict]):
        source_dir = deliver(tmp_path / "source", raw_web_events=events, **tables)
        return all_jobs()[job_name](spark, source_dir, warehouse_dir)

    return run_job


def test_late_event_merges_two_sessions(spark, run_on):
    first_event = event("E1", "b", at(), email="ann@example.com")
    assert (
        run_on(
            "stream_web_sessions", first_event, event("E3", "b", at(minutes=60))
        ).count()
        == 2
    )
    sessions_df = run_on(
        "stream_web_sessions", event("E2", "b", at(minutes=30)), first_event
    )
    assert rows(sessions_df, "event_count", "customer_email") == [
        (3, "ann@example.com")
    ]
    assert rows(spark.table("live.web_sessions"), "event_count", "day") == [
        (3, NOON.date())
    ]


def test_late_events_retract_one_abandoned_cart_and_backfill_email_of_another(run_on):
    cart_events = [
        event(f"cart_{browser}", browser, at(), "add_to_cart") for browser in "ab"
    ]
    assert run_on("stream_abandoned_carts", *cart_events).count() == 2
    abandoned_df = run_on(
        "stream_abandoned_carts",
        event("purchase", "a", at(minutes=60), "checkout_complete"),
        event("login", "b", at(days=-400), email="ann@example.com"),
    )
    assert rows(abandoned_df, "event_id", "customer_email") == [
        ("cart_b", "ann@example.com")
    ]
    abandoned_df = run_on(
        "stream_abandoned_carts", event("cart_c", "b", at(days=9), "add_to_cart")
    )
    assert rows(abandoned_df, "customer_email") == [("ann@example.com",)] * 2


def test_checkout_is_unmatched_until_its_order_arrives(run_on):
    checkout = event("E1", "b", at(hours=12), "checkout_complete", "ann@example.com")
    assert rows(run_on("stream_checkout_order_match", checkout), "order_id") == [
        (None,)
    ]
    previous_day_order = order("O1", "ann@example.com", at(hours=12, minutes=-2))
    matches_df = run_on("stream_checkout_order_match", raw_orders=[previous_day_order])
    assert rows(matches_df, "order_id") == [("O1",)]


def test_ingest_partitions_by_date_and_quarantines_invalid_timestamps(spark, run_on):
    events = [
        event("E1", "b", at()),
        event("E2", None, at(days=-365)),
        event("E3", "b", "soon"),
    ]
    run_on("stream_web_events_ingest", *events)
    ingested_df = run_on("stream_web_events_ingest", *events)
    expected = [("E1", date(2025, 3, 8)), ("E2", date(2024, 3, 8))]
    assert (
        rows(spark.table(ingest.STAGED_EVENTS.table), "event_id", "event_date")
        == expected
    )
    partition_dirs = {Path(file).parent.name for file in ingested_df.inputFiles()}
    assert partition_dirs == {f"event_date={day}" for _, day in expected}
    quarantined_df = spark.table(ingest.UNTIMED_EVENTS)
    assert rows(quarantined_df, "event_id", "timestamp_text") == [("E3", "soon")]


def test_session_is_appended_after_closing_and_never_updated(run_on):
    def process_events(*events: dict) -> list[tuple]:
        sessions_df = run_on("stream_closed_sessions", *events)
        duration_minutes = F.timestamp_diff("MINUTE", "session_start", "session_end")
        return rows(sessions_df, "anonymous_id", duration_minutes, "event_count")

    first_event = event("E1", "a", at())
    assert process_events(first_event, event("E2", "b", at(days=2))) == []
    late_event = event("E3", "a", at(minutes=30))
    assert process_events(first_event, late_event, event("E4", "b", at(days=4))) == [
        ("a", 30, 2)
    ]
    expired_event = event("E5", "a", at(minutes=40))
    assert process_events(expired_event, event("E6", "b", at(days=6))) == [
        ("a", 30, 2),
        ("b", 0, 1),
    ]


def test_closed_sessions_from_out_of_order_backlog_match_batch_result(
    spark, samples, tmp_path
):
    events = pq.read_table(samples / "sf0.01/raw_web_events.parquet")
    pq.write_table(events.sort_by("anonymous_id"), tmp_path / "raw_web_events.parquet")
    closed_sessions_sql = f"""
        SELECT * FROM ({render_definition("stream_web_sessions")})
        QUALIFY session_end + INTERVAL 30 MINUTE <= max(session_end) OVER () - INTERVAL 3 DAY"""
    closed_sessions_df = all_jobs()["stream_closed_sessions"](spark, str(tmp_path))
    assert_same_table(
        closed_sessions_df.toArrow(), query(tmp_path, closed_sessions_sql)
    )


def test_future_dated_events_do_not_drop_on_time_sessions(spark, run_on):
    deliveries = [dict(delivery_id=1, event_id="days_ahead", arrived_at=NOON)]
    misdated = event("days_ahead", "x", at(days=3)), event(
        "years_ahead", "y", at(days=600)
    )
    run_on(
        "stream_closed_sessions",
        event("E0", "a", at()),
        *misdated,
        web_event_deliveries=deliveries,
    )
    next_batch = [
        event(f"E{day}", "a", at(days=day)) for day in (-4, -1, *range(1, 21))
    ]
    assert run_on("stream_closed_sessions", *next_batch).count() == len(range(-1, 17))
    quarantined = rows(spark.table(clocks.MISDATED_EVENTS), "event_id")
    assert quarantined == [("days_ahead",), ("years_ahead",)]
    assert rows(spark.table(clocks.DISCARDED_COUNTS)) == [
        ("misdated", 2),
        ("overdue", 1),
    ]

    post_outage_events = [event(browser, browser, at(days=90)) for browser in "bcd"]
    assert run_on("stream_closed_sessions", *post_outage_events).count() == len(
        range(-1, 21)
    )


def test_restart_loads_new_members_and_tiers(spark, tmp_path, run_on):
    def make_orders(batch_no: int) -> list[dict]:
        return [
            order(f"{name}{batch_no}", f"{name}@example.com") for name in ("ann", "bob")
        ]

    ann, bob = (customer(name, f"{name}@example.com") for name in ("ann", "bob"))
    tiers = [tier("ann", "Bronze", "2024-01-01")]
    run_on(
        "stream_fct_orders",
        raw_customers=[ann],
        raw_tier_history=tiers,
        raw_orders=make_orders(1),
    )
    tiers = [tier("ann", "Gold", "2025-01-01"), tier("bob", "Silver", "2025-01-01")]
    fact_df = run_on(
        "stream_fct_orders",
        raw_customers=[bob],
        raw_tier_history=tiers,
        raw_orders=make_orders(2),
    )
    assert rows(fact_df, "tier") == [("Gold",), ("Gold",), ("Silver",), ("Silver",)]
    assert_matches_expected(fact_df, "stream_fct_orders", tmp_path / "source")
    assert_matches_expected(
        spark.table(orders.DIM_CUSTOMER), "dim_customer", tmp_path / "source"
    )


def test_outlier_timestamp_adds_only_one_hour_to_lookup_ranges():
    assert Hours([]).spans() == []
    assert Hours([0, 20_000, 20_001]).spans() == [(0, 0), (20_000, 20_001)]

    sparse_hours = [0, *range(20_000, 20_100, 2)]
    spans = Hours(sparse_hours).spans()
    assert len(spans) == MAX_TIME_RANGES and spans[0] == (0, 0)
    assert all(
        any(start <= hour <= end for start, end in spans) for hour in sparse_hours
    )
