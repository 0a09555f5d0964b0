"""Intermediate results, materialized to shared storage so that they survive executor loss.

Unlike a cache or an RDD checkpoint, a Parquet table supports column pruning downstream and gives
Spark accurate size statistics, so it is broadcast only when it is actually small.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martwright.storage.paths import SharedPath

Materializer = Callable[[DataFrame], DataFrame]


def scratch_folder(spark: SparkSession, purpose: str) -> SharedPath:
    """Name a new folder below ``spark.checkpoint.dir``.

    Only a local session may leave that option unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="martwright-")
        sc.setCheckpointDir(root)
    return SharedPath(spark, root) / f"martwright-{purpose}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, purpose: str) -> SharedPath:
    """Create a :func:`scratch_folder` that is deleted when the application exits."""
    scratch_dir = scratch_folder(spark, purpose)
    scratch_dir.make_temporary()
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, to avoid recomputation or truncate lineage."""
    return _materialize_to_parquet(temporary_folder(rows.sparkSession, "step"), rows)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a scoped :func:`materialize` whose output is deleted when the context exits.

    Used for micro-batches, since a streaming application may run indefinitely.
    """
    scratch_dir = scratch_folder(spark, "batch")
    cleanup = scratch_dir.make_temporary()
    try:
        yield lambda rows: _materialize_to_parquet(scratch_dir, rows)
    finally:
        cleanup()


def _materialize_to_parquet(scratch_dir: SharedPath, rows: DataFrame) -> DataFrame:
    path = str(scratch_dir / uuid.uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
