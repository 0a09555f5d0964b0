"""Predict a session's conversion probability at the time of its first event."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.columns import url_path
from martwright.functions.times import utc_midnight
from martwright.learning.logistic import LogisticModel
from martwright.models.star import open_star
from martwright.registry import job
from martwright.storage.scratch import materialize
from martwright.storage.warehouse import Warehouse
from martwright.web.events import (
    BROWSER_SESSIONIZER,
    SESSION_KEY,
    event_sort_key,
    is_purchase,
)

CUTOFF = date(2026, 1, 1)

_SCHEME_AND_HOST = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//[^/]*"

CONVERSION_MODEL = LogisticModel(
    numeric=("logged_in", "known_browser", "earlier_sessions", "earlier_conversion"),
    categorical=("section", "folder", "path", "event_type"),
    row_id=SESSION_KEY,
)


def build_session_examples(events: DataFrame) -> DataFrame:
    """Build features for each session from its first event and the browser's prior sessions.

    ``bought_at``, the time of the session's first purchase, is the only column using later events.
    """
    logged_in = F.col("customer_email").isNotNull()
    page = url_path("page_url").alias("page")
    event_features = F.struct(page, "event_type", logged_in.alias("logged_in"))
    partial_sessions = BROWSER_SESSIONIZER.cells(
        events,
        F.min_by(event_features, event_sort_key()).alias("opening"),
        F.min(F.when(is_purchase(), F.col("event_timestamp"))).alias("bought_at"),
        F.max(logged_in).alias("has_login"),
    )
    sessions = partial_sessions.groupBy(*SESSION_KEY, "session_no").agg(
        F.min_by("opening", "cell").alias("opening"),
        F.min("bought_at").alias("bought_at"),
        F.max("has_login").alias("has_login"),
    )
    # Sessions are more than the inactivity gap apart, which bounds the window size per browser ID.
    prior_sessions_window = (
        Window.partitionBy("anonymous_id")
        .orderBy("session_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    path = F.regexp_replace("opening.page", _SCHEME_AND_HOST, "")
    return sessions.select(
        *SESSION_KEY,
        "opening.event_type",
        "opening.logged_in",
        # Rare paths carry little signal, so also use the first path segment and parent folder.
        F.substring_index(path, "/", 2).alias("section"),
        F.regexp_extract(path, r"(?s)\A.*/", 0).alias("folder"),
        path.alias("path"),
        (F.count_if("has_login").over(prior_sessions_window) > 0).alias(
            "known_browser"
        ),
        F.log1p(F.log("session_no")).alias("earlier_sessions"),
        (F.count("bought_at").over(prior_sessions_window) / F.col("session_no")).alias(
            "earlier_conversion"
        ),
        "bought_at",
    )


@job
def learn_session_conversion(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Return the conversion probability and actual outcome of each session from the cutoff on."""
    examples = materialize(
        build_session_examples(open_star(spark, source_dir).stg_web_events)
    )
    cutoff_ts = utc_midnight(cutoff)
    is_training = F.col("session_start") < cutoff_ts
    converted_before_cutoff = F.coalesce(F.col("bought_at") < cutoff_ts, F.lit(False))
    weights = CONVERSION_MODEL.fit(
        examples.filter(is_training), converted_before_cutoff
    )
    stored_weights = Warehouse(spark, warehouse_dir).replace(
        "learned.session_conversion", weights
    )
    return CONVERSION_MODEL.score(examples.filter(~is_training), stored_weights).select(
        *SESSION_KEY, "probability", F.col("bought_at").isNotNull().alias("converted")
    )
