"""Page-to-page transitions and per-page conversion probabilities."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.columns import url_path
from martwright.models.star import open_star
from martwright.operators.markov import absorption_probabilities
from martwright.operators.ordered import NextNonNull, RunningSum
from martwright.registry import job
from martwright.storage.scratch import materialize
from martwright.web.events import BROWSER_SESSIONIZER, is_purchase, project_events

# Sentinel page for a completed checkout. No real URL path contains a question mark.
PURCHASE = "?purchase"


def count_transitions(staged: DataFrame, page: Column) -> DataFrame:
    """Count the transitions from ``state`` to ``target`` within sessions, as ``weight``.

    Both are values of ``page``, and the target is null at the end of a session. Events with a null
    page extend the session but add no transition. Transitions after a session's first ``PURCHASE``
    are excluded.
    """
    events = project_events(staged, page.alias("state")).withColumn(
        "buys", (F.col("state") == PURCHASE).cast("int")
    )
    return (
        BROWSER_SESSIONIZER.assign(
            events, target=NextNonNull("state"), purchases=RunningSum("buys")
        )
        .filter("state IS NOT NULL AND purchases = 0")
        .groupBy("state", "target")
        .agg(F.count("*").alias("weight"))
    )


@job
def page_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each page's next-page counts and shares, where a null next page means an exit."""
    staged = open_star(spark, source_dir).stg_web_events
    transitions = materialize(count_transitions(staged, url_path("page_url")))
    return transitions.join(_count_outgoing_transitions(transitions), "state").select(
        F.col("state").alias("from_path"),
        F.col("target").alias("to_path"),
        F.col("weight").alias("transition_count"),
        (F.col("weight") / F.col("move_count")).alias("share"),
    )


@job
def page_conversion_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each page's purchase probability from a Markov chain of page transitions."""
    page = F.when(is_purchase(), PURCHASE).otherwise(url_path("page_url"))
    transitions = materialize(
        count_transitions(open_star(spark, source_dir).stg_web_events, page)
    )
    return (
        _count_outgoing_transitions(transitions)
        .join(absorption_probabilities(transitions, PURCHASE), "state")
        .withColumnsRenamed({"state": "path", "probability": "purchase_probability"})
    )


def _count_outgoing_transitions(transitions: DataFrame) -> DataFrame:
    return transitions.groupBy("state").agg(F.sum("weight").alias("move_count"))
