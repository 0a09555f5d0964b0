"""Definitions shared by all clickstream jobs: event filters, event ordering and the session gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName
from martwright.models.domains import CHECKOUT_COMPLETE
from martwright.operators.frames import prevent_filter_pushdown
from martwright.operators.sessions import Sessionizer

# Timestamps have one-second precision, so the event ID breaks ties.
EVENT_ORDER = ("event_timestamp", "event_id")

SESSION_GAP = timedelta(minutes=30)
SESSION_KEY = ("anonymous_id", "session_start")
BROWSER_SESSIONIZER = Sessionizer("anonymous_id", *EVENT_ORDER, SESSION_GAP)


def event_sort_key() -> Column:
    """Return a struct that sorts events by timestamp, then by event ID."""
    return F.struct(*EVENT_ORDER)


def is_tracked() -> Column:
    """Return whether an event has both a browser ID and a timestamp."""
    return F.col("anonymous_id").isNotNull() & F.col("event_timestamp").isNotNull()


def is_purchase() -> Column:
    """Return whether an event completes a checkout. The result is never null."""
    return F.col("event_type").eqNullSafe(CHECKOUT_COMPLETE)


def login() -> Column:
    """Return a struct of an event's sort columns and customer email, or null if it has no email."""
    return F.when(
        F.col("customer_email").isNotNull(), F.struct(*EVENT_ORDER, "customer_email")
    )


def project_events(staged: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select only the browser ID, timestamp, event ID and given columns to reduce shuffle size."""
    return staged.select("anonymous_id", *EVENT_ORDER, *columns)


def tracked_events(staged: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return :func:`project_events` rows with a browser ID and timestamp, including duplicates."""
    return prevent_filter_pushdown(
        project_events(staged, *columns), "event_timestamp"
    ).filter(is_tracked())
