"""Purchase funnel analysis: session progression from page view through cart and checkout."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.times import utc_date
from martwright.models.domains import (
    ADD_TO_CART,
    CHECKOUT_COMPLETE,
    CHECKOUT_START,
    PAGE_VIEW,
)
from martwright.models.star import open_star
from martwright.operators.ordered import NextNonNull, PreviousNonNull, RunningSum
from martwright.registry import job
from martwright.web.events import BROWSER_SESSIONIZER, project_events

# Maps each step's output column to its event type, in funnel order.
STEPS = {
    "viewed": PAGE_VIEW,
    "carted": ADD_TO_CART,
    "checked_out": CHECKOUT_START,
    "purchased": CHECKOUT_COMPLETE,
}


def session_funnels(staged: DataFrame) -> DataFrame:
    """Flag the funnel steps that each session reached after completing all earlier steps in order.

    The funnel is matched from both ends in one pass: it is complete if the first add-to-cart after
    a page view comes before the last checkout start that is followed by a purchase.
    """
    event_flags = [
        F.when(F.col("event_type") == event_type, True).alias(event_type)
        for event_type in STEPS.values()
    ]

    def position_of(event_type: str, *conditions: str) -> Column:
        return F.when(
            F.expr(" AND ".join([event_type, *conditions])), F.col("position")
        )

    first_cart_position = F.min(position_of(ADD_TO_CART, "after_view"))
    step_flags = [
        F.max(PAGE_VIEW),
        first_cart_position.isNotNull(),
        first_cart_position < F.max(position_of(CHECKOUT_START)),
        first_cart_position < F.max(position_of(CHECKOUT_START, "before_purchase")),
    ]
    return BROWSER_SESSIONIZER.summarize(
        project_events(staged, F.lit(1).alias("one"), *event_flags),
        *[
            F.coalesce(flag, F.lit(False)).alias(step)
            for step, flag in zip(STEPS, step_flags)
        ],
        position=RunningSum("one"),
        after_view=PreviousNonNull(PAGE_VIEW),
        before_purchase=NextNonNull(CHECKOUT_COMPLETE),
    )


@job
def web_funnel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count sessions per day, in total and by funnel step: view, cart, checkout and purchase."""
    return (
        session_funnels(open_star(spark, source_dir).stg_web_events)
        .groupBy(utc_date("session_start").alias("session_date"))
        .agg(
            F.count("*").alias("session_count"),
            *[F.count_if(step).alias(step) for step in STEPS],
        )
    )
