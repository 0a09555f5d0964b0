"""Batch sessionization of web events, using a 30-minute inactivity gap."""

import dataclasses
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.concurrency import run_in_parallel
from martwright.functions.times import utc_date
from martwright.models.calendar import Calendar
from martwright.models.customers import VERSION_PERIODS
from martwright.models.star import open_star
from martwright.operators.ordered import (
    RunningSum,
    first_value,
    next_non_null,
    last_value,
    previous_non_null,
)
from martwright.registry import job
from martwright.storage.scratch import materialize
from martwright.storage.warehouse import Warehouse
from martwright.web.events import (
    BROWSER_SESSIONIZER,
    SESSION_GAP,
    SESSION_KEY,
    event_sort_key,
    is_purchase,
    project_events,
)
from martwright.web.stitching import stitch

PERSON_SESSIONIZER = dataclasses.replace(BROWSER_SESSIONIZER, key="resolved_email")


def number_events(staged: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return each tracked event with its session number, session start and in-session position."""
    sessionizer = dataclasses.replace(BROWSER_SESSIONIZER, gap=gap)
    events = project_events(staged, F.lit(1).alias("one"))
    return sessionizer.assign(events, event_no=RunningSum("one")).select(
        "event_id",
        "anonymous_id",
        "event_timestamp",
        "session_no",
        "session_start",
        "event_no",
    )


def build_browser_sessions(staged: DataFrame) -> DataFrame:
    """Return one row per browser session: start, end, customer, landing page and conversion flag.

    Duplicate events affect none of these values, so each task pre-aggregates its events and no
    individual events are shuffled.
    """
    sessions = (
        BROWSER_SESSIONIZER.cells(staged, *_session_aggregates())
        .groupBy(*SESSION_KEY)
        .agg(
            F.max("last_at").alias("session_end"),
            first_value("first_login", F.col("cell")).alias("first_login"),
            last_value("last_login", F.col("cell")).alias("last_login"),
            F.min_by("landing_url", "cell").alias("landing_url"),
            F.max("converted").alias("converted"),
        )
    )
    return _with_customer(sessions)


def build_browser_sessions_with_counts(staged: DataFrame) -> DataFrame:
    """Return the sessions of :func:`build_browser_sessions` with event and distinct page counts.

    The counts require event-level rows, so the events cannot be pre-aggregated.
    """
    events = project_events(staged, "customer_email", "page_url", "event_type")
    sessions = BROWSER_SESSIONIZER.summarize(
        events,
        F.max("event_timestamp").alias("session_end"),
        F.count("*").alias("event_count"),
        F.count_distinct("page_url").alias("page_count"),
        *_session_aggregates(),
    )
    return _with_customer(sessions)


def build_session_fact(
    staged: DataFrame, dim_customer: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return :func:`build_browser_sessions_with_counts` rows with customer and date dimension keys.

    If several CRM records share the session's email, the lowest key valid on that date is used.
    """
    sessions, versions = run_in_parallel(
        staged.sparkSession,
        lambda: materialize(build_browser_sessions_with_counts(staged)),
        lambda: materialize(
            VERSION_PERIODS.lowest_per_day(dim_customer, "customer_key")
        ),
    )
    with_date = sessions.withColumn("session_date", utc_date("session_start"))
    return VERSION_PERIODS.look_up(
        with_date, versions, "customer_email", "session_date"
    ).select(
        *SESSION_KEY,
        "session_end",
        calendar.key(F.col("session_date")).alias("date_key"),
        "customer_email",
        "customer_key",
        "event_count",
        "page_count",
        "landing_url",
        "converted",
    )


def build_person_sessions(staged: DataFrame) -> DataFrame:
    """Return one row per session of a stitched customer, across all of their browsers."""
    spans = PERSON_SESSIONIZER.spans(
        stitch(staged, is_purchase().alias("converted")),
        F.count("*").alias("events"),
        F.count_if(F.col("resolution") != "own").alias("stitched"),
        F.max("converted").alias("converted"),
        by=["anonymous_id"],
    )
    return (
        PERSON_SESSIONIZER.label(materialize(spans))
        .groupBy(F.col("resolved_email").alias("customer_email"), "session_start")
        .agg(
            F.max("last_at").alias("session_end"),
            F.sum("events").alias("event_count"),
            F.sum("stitched").alias("stitched_count"),
            F.count_distinct("anonymous_id").alias("device_count"),
            F.max("converted").alias("converted"),
        )
    )


@job
def web_sessionize(
    spark: SparkSession,
    source_dir: str,
    gap_minutes: int = SESSION_GAP // timedelta(minutes=1),
) -> DataFrame:
    """Sessionize web events by browser, starting a new session when inactivity exceeds the gap."""
    staged = open_star(spark, source_dir).stg_web_events
    return number_events(staged, timedelta(minutes=gap_minutes))


@job
def fct_web_sessions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the session fact table: each session's customer, keys, counts and conversion flag."""
    star = open_star(spark, source_dir)
    fact = build_session_fact(star.stg_web_events, star.dim_customer, star.calendar)
    return Warehouse(spark, warehouse_dir).replace("marts.fct_web_sessions", fact)


@job
def cross_device_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessionize web events by customer, so that switching devices does not split a session."""
    return build_person_sessions(open_star(spark, source_dir).stg_web_events)


def _session_aggregates() -> list[Column]:
    sort_key = event_sort_key()
    return [
        first_value("customer_email", sort_key).alias("first_login"),
        last_value("customer_email", sort_key).alias("last_login"),
        F.min_by("page_url", sort_key).alias("landing_url"),
        F.max(is_purchase()).alias("converted"),
    ]


def _with_customer(sessions: DataFrame) -> DataFrame:
    """Add the customer email that identity stitching resolves for each session's last event.

    Sessions are more than the session gap apart, which bounds the window partition size even for
    the busiest browser ID.
    """
    window = Window.partitionBy("anonymous_id").orderBy("session_start")
    customer_email = F.coalesce(
        "last_login",
        previous_non_null("last_login", window),
        next_non_null("first_login", window),
    )
    return sessions.withColumn("customer_email", customer_email).drop(
        "first_login", "last_login"
    )
