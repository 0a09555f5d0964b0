"""Limit broadcast joins in stream and feed batches.

A broadcast table is collected again for every query that joins it, and every batch runs dozens of
queries. Spark picks tables to broadcast by their compressed size on disk, which can be a tenth of
their size in memory.
"""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.frames import join_null_safe
from martwright.operators.skew import (
    BROADCAST_BYTES_OPTION,
    get_broadcast_threshold,
    estimate_size_bytes,
)
from martwright.session import set_options

# Approximate number of lookups per batch. The broadcast threshold is split evenly among them.
LOOKUPS_PER_BATCH = 32

_LOCK = threading.Lock()
_ACTIVE_SCOPE_COUNTS: Counter[SparkSession] = Counter()
_SAVED_SESSION_OPTIONS: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def sparing_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily restrict broadcasts to tables whose measured size fits the per-lookup threshold.

    Scopes may nest or overlap across threads. The last to exit restores the session options.
    """
    with _LOCK:
        if not _ACTIVE_SCOPE_COUNTS[spark]:
            options = {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                BROADCAST_BYTES_OPTION: str(
                    get_broadcast_threshold(spark) // LOOKUPS_PER_BATCH
                ),
            }
            _SAVED_SESSION_OPTIONS[spark] = {
                option: spark.conf.get(option, None) for option in options
            }
            set_options(spark, options)
        _ACTIVE_SCOPE_COUNTS[spark] += 1
    try:
        yield
    finally:
        with _LOCK:
            _ACTIVE_SCOPE_COUNTS[spark] -= 1
            if not _ACTIVE_SCOPE_COUNTS[spark]:
                del _ACTIVE_SCOPE_COUNTS[spark]
                set_options(spark, _SAVED_SESSION_OPTIONS.pop(spark))


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter a join input with a broadcast semi-join on ``keys``.

    If the keys are too large to broadcast, ``df`` is returned unchanged. Size estimation stops once
    there are more keys than could fit within the threshold.
    """
    threshold = get_broadcast_threshold(keys.sparkSession)
    (size_bytes,) = (
        keys.limit(max(threshold, 0) // 8 + 1).select(estimate_size_bytes(keys)).first()
    )
    if size_bytes > threshold:
        return df
    return join_null_safe(df, F.broadcast(keys), keys.columns, "left_semi")
