"""Streaming readers for source tables."""

import math
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from martwright.operators.frames import union_all
from martwright.settings import Settings
from martwright.sources.parquet import read_source, source_path
from martwright.sources.schemas import SCHEMAS
from martwright.storage.paths import SharedPath
from martwright.storage.warehouse import Warehouse

# Default number of micro-batches for a single-file source or a large backlog, so that an
# interruption loses only part of the work.
NUM_BATCHES = 3


class LandingZone:
    """A warehouse directory that a stream watches, where deliveries are published atomically."""

    def __init__(self, warehouse: Warehouse, feed: str) -> None:
        self.folder = warehouse.root / "landing" / feed
        self._drafts = warehouse.root / "landing" / "drafts"

    def deliver(self, name: str, write: Callable[[SharedPath], None]) -> None:
        """Call ``write`` on a temporary directory and publish it, unless the delivery exists."""
        if not (self.folder / name).exists():
            temp_dir = self._drafts / uuid.uuid4().hex
            write(temp_dir)
            temp_dir.move_to(self.folder / name)


def open_feed(
    warehouse: Warehouse, source_dir: str, table: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Return a source table as a stream with its declared schema.

    A directory source is watched in place, and files added later are picked up. Spark cannot split
    a single file across micro-batches, so a single-file source is first divided into equal row
    ranges, each written as one micro-batch's worth of files.

    A batch with many keys requires a full scan of the stored data. A fixed batch size would make
    the cost quadratic in the backlog size, so batches scale with the directory's file count.
    """
    spark = warehouse.spark
    stream_path = source = source_path(spark, source_dir, table)
    if stream_path.is_file():
        landing_zone = LandingZone(warehouse, table)
        rows = read_source(spark, source_dir, table)
        landing_zone.deliver(
            stream_path.fingerprint(), partial(_write_batches, rows, batches)
        )
        stream_path = landing_zone.folder
    reader = file_stream(spark)
    settings = Settings.of(spark)
    if settings.batches_grow and stream_path is source:
        batch_size = math.ceil(source.file_count() / batches)
        reader = reader.option(
            "maxFilesPerTrigger", max(batch_size, settings.files_per_batch)
        )
    return reader.schema(SCHEMAS[table]).parquet(str(stream_path))


def file_stream(spark: SparkSession, in_batches: bool = True) -> DataStreamReader:
    """Return a stream reader that reads a directory recursively, oldest files first."""
    limit = (
        {"maxFilesPerTrigger": Settings.of(spark).files_per_batch} if in_batches else {}
    )
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", **limit
    )


def multiplex_streams(streams: dict[str, DataFrame]) -> DataFrame:
    """Union streams with different schemas, so that they share one query and one commit."""
    return union_all(
        stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
    )


def demultiplex_batch(batch: DataFrame, stream_name: str) -> DataFrame:
    """Return one stream's rows from a multiplexed micro-batch."""
    return batch.filter(F.col(stream_name).isNotNull()).select(f"{stream_name}.*")


def _write_batches(rows: DataFrame, batches: int, folder: SharedPath) -> None:
    batch_index = F.expr(f"_metadata.row_index * {batches} DIV {max(rows.count(), 1)}")
    num_files = Settings.of(rows.sparkSession).files_per_batch
    for i in range(batches):
        rows.filter(batch_index == i).repartition(num_files).write.parquet(
            str(folder / str(i))
        )
