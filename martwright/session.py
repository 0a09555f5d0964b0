"""SparkSession creation and the configuration that the jobs are tuned for."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# None of these options affect results, and the jobs also run in an externally created session.
OPTIONS = {
    # Adaptive query execution sizes shuffles, picks broadcast joins from runtime statistics and
    # splits skewed join partitions, even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A stream reruns the same plans in every micro-batch, and they overflow the default cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike the default INT96, this type has the statistics needed for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    # Keeps streaming state off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_OPTIONS_LOCK = threading.RLock()


def create_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("martwright").config(
        map={**OPTIONS, **(options or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def set_options(spark: SparkSession, options: Mapping[str, str | None]) -> None:
    """Set Spark config options, unsetting those whose value is None."""
    for option, value in options.items():
        if value is None:
            spark.conf.unset(option)
        else:
            spark.conf.set(option, value)


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark config options, restoring the previous values on exit."""
    with _OPTIONS_LOCK:
        previous_options = {option: spark.conf.get(option, None) for option in options}
        try:
            set_options(spark, options)
            yield
        finally:
            set_options(spark, previous_options)


def fast_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily speed up file listing. Only use on directories not written by a file sink.

    By default, Spark starts one task per subdirectory, and logs a stack trace for each glob
    pattern in which it fails to find file sink metadata.
    """
    parallelism = spark.sparkContext.defaultParallelism
    return session_options(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                parallelism
            ),
            "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true",
        },
    )
