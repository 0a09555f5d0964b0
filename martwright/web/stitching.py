"""Identity stitching: resolve anonymous web events to known customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName
from martwright.functions.times import HOUR, time_bucket
from martwright.models.star import open_star
from martwright.operators.ordered import (
    NextNonNull,
    PreviousNonNull,
    compute_window_measures,
)
from martwright.operators.skew import NUM_SALTS
from martwright.registry import job
from martwright.web.events import EVENT_ORDER, is_tracked, project_events


def stitch(staged: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return deduplicated events with the given columns, ``resolved_email`` and ``resolution``.

    ``resolution`` records the source of the email, in order of precedence: the event itself
    (``own``), the browser's previous login (``earlier``), its next login (``later``), or ``none``.
    Emails are not propagated to or from events that lack a browser ID or a timestamp.
    """
    # Events with a null timestamp affect no other events, so they can be salted across slices.
    salt = F.pmod(F.hash("event_id"), F.lit(NUM_SALTS))
    events = compute_window_measures(
        project_events(
            staged, F.col("customer_email").alias("own"), *columns
        ).withColumn("given", F.when(is_tracked(), F.col("own"))),
        key="anonymous_id",
        order=EVENT_ORDER,
        slice_by=F.coalesce(time_bucket("event_timestamp", HOUR), salt),
        measures={"earlier": PreviousNonNull("given"), "later": NextNonNull("given")},
        drop_copies=True,
    )
    emails_by_source = {
        "own": F.col("own"),
        "earlier": F.when(is_tracked(), F.col("earlier")),
        "later": F.when(is_tracked(), F.col("later")),
    }
    resolutions = [
        F.when(email.isNotNull(), source) for source, email in emails_by_source.items()
    ]
    return events.withColumns(
        {
            "resolved_email": F.coalesce(*emails_by_source.values()),
            "resolution": F.coalesce(*resolutions, F.lit("none")),
        }
    ).drop("given", *emails_by_source)


@job
def web_identity_stitch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute every web event to the customer who logged in on the same browser."""
    return stitch(open_star(spark, source_dir).stg_web_events).select(
        "event_id", "anonymous_id", "event_timestamp", "resolved_email", "resolution"
    )
