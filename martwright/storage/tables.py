"""Storage layout and merge-on-read logic for tables made up of Parquet directories.

Full loads and appends add a data directory. A merge adds a change set: a directory of upserted rows
and deleted keys, sequenced by ``_change_no``. A row is current unless a later change set contains
its key, so the cost of a merge scales with the size of the change rather than the table.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from martwright.operators.frames import empty_frame, union_all
from martwright.operators.skew import get_broadcast_threshold, estimate_size_bytes
from martwright.session import fast_file_listing
from martwright.storage.paths import SharedPath

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_BUCKET = "bucket"
_CHANGE_FIELDS = [
    StructField("_change_no", IntegerType()),
    StructField("_deleted", BooleanType()),
]

RowFilter = Callable[[DataFrame], DataFrame]


def bucket_of(column: str, num_buckets: int) -> Column:
    """Return the hash bucket of a column's value. Nulls are also assigned a bucket."""
    return F.pmod(F.xxhash64(column), F.lit(num_buckets))


@dataclass(frozen=True)
class Layout:
    """A table's merge key, partitioning and sort order.

    Attributes:
        key: the merge key columns.
        partition_by: the partition column, if any.
        buckets: the number of hash buckets for that column, or 0 for one partition per value.
        order_by: the columns by which each file of a partition is sorted.
    """

    key: Sequence[str] = ()
    partition_by: str | None = None
    buckets: int = 0
    order_by: Sequence[str] = ()

    @property
    def folder_column(self) -> str | None:
        """The column name in partition paths. The bucket column is not part of the table schema."""
        return _BUCKET if self.buckets else self.partition_by

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer, rebalanced so tasks write few partitions and large ones span many tasks."""
        if not self.partition_by:
            return df.write
        if self.buckets:
            df = df.withColumn(_BUCKET, bucket_of(self.partition_by, self.buckets))
        df = df.hint("rebalance", self.folder_column)
        sorted_df = df.sortWithinPartitions(self.folder_column, *self.order_by)
        return sorted_df.write.partitionBy(self.folder_column)


@dataclass(frozen=True)
class StoredTable:
    """Table metadata recorded in a commit.

    Attributes:
        columns: the table's schema as JSON.
        layout: its merge key and partitioning.
        folders: the names of the data directories written by full loads and appends.
        change_sets: the names of the change set directories written by merges.
        version: a number that increases whenever the data may have changed.
        linked_dir: the location of the directories, if external to the warehouse.
    """

    columns: dict
    layout: Layout = Layout()
    folders: Sequence[str] = ()
    change_sets: Sequence[str] = ()
    version: int = 0
    linked_dir: str | None = None

    @classmethod
    def of(cls, schema: StructType, layout: Layout, **kwargs) -> "StoredTable":
        """Build table metadata from a schema's names and types, making all columns nullable."""
        fields = [StructField(field.name, field.dataType) for field in schema]
        return cls(StructType(fields).jsonValue(), layout, **kwargs)

    @property
    def schema(self) -> StructType:
        """The table schema."""
        return StructType.fromJson(self.columns)

    @property
    def change_schema(self) -> StructType:
        """The change set schema."""
        return StructType(self.schema.fields + _CHANGE_FIELDS)

    @property
    def superseded(self) -> str:
        """The SQL join condition under which the change ``later`` supersedes the stored ``row``."""
        key_conditions = [
            f"row.{column} <=> later.{column}" for column in self.layout.key
        ]
        return " AND ".join(
            [*key_conditions, "later._change_no > coalesce(row._change_no, 0)"]
        )

    @property
    def read_option(self) -> str:
        """The reader option to ignore bucket partitions or discover partitions across directories."""
        return (
            "recursiveFileLookup"
            if self.layout.buckets
            else "ignoreInvalidPartitionPaths"
        )


@dataclass(frozen=True)
class TableFiles:
    """Reader for a stored table's files at a given location."""

    spark: SparkSession
    location: str
    table: StoredTable

    def current_rows(
        self, partitions: Collection | None = None, row_filter: RowFilter | None = None
    ) -> DataFrame:
        """Return the current rows, optionally restricted by ``partitions`` and ``row_filter``.

        The filter runs first to reduce the input to the anti join that drops superseded rows.
        """
        table = self.table
        row_filter = row_filter or (lambda df: df)
        base_rows = self.read(table.folders, table.schema, partitions)
        if not table.change_sets:
            return row_filter(base_rows)
        changes = self.read(table.change_sets, table.change_schema, partitions)
        changed_keys = changes.select(*table.layout.key, "_change_no")
        later_changes = changed_keys.alias("later").hint(
            "broadcast" if self._has_few_changes(changed_keys) else "merge"
        )
        return (
            row_filter(union_all([base_rows, changes.filter("NOT _deleted")]))
            .alias("row")
            .join(later_changes, F.expr(table.superseded), "left_anti")
            .drop("_change_no", "_deleted")
        )

    def read(
        self,
        folders: Sequence[str],
        schema: StructType,
        partitions: Collection | None = None,
    ) -> DataFrame:
        """Read the given directories, pruning partitions before their files are listed."""
        layout, paths = self.table.layout, list(folders)
        if layout.partition_by and partitions is not None:
            pattern = f"{_glob_alternation(folders)}/{layout.folder_column}={_glob_alternation(partitions)}"
            has_matches = (
                folders
                and partitions
                and SharedPath(self.spark, self.location).count(pattern)
            )
            paths = [pattern] if has_matches else []
        if not paths:
            return empty_frame(self.spark, schema)

        paths = [f"{self.location}/{path}" for path in paths]
        reader = self.spark.read.schema(schema)
        if not layout.partition_by:
            return reader.parquet(*paths)
        with fast_file_listing(self.spark):
            reader = reader.option(self.table.read_option, True).option(
                "basePath", self.location
            )
            return reader.parquet(*paths).select(*schema.names)

    def pattern(self) -> str:
        """Return a single glob pattern that matches all data directories and change sets."""
        folders = [*self.table.folders, *self.table.change_sets]
        return f"{self.location}/{_glob_alternation(folders) if folders[1:] else folders[0]}"

    def _has_few_changes(self, changed_keys: DataFrame) -> bool:
        """Return whether the changed keys are small enough to broadcast on every read.

        Small files can decompress to many times their size, so the size of the keys is estimated too.
        It is doubled because Spark collects them once for the base data and once for the change sets.
        """
        location = SharedPath(self.spark, self.location)
        sizes = ((location / folder).size() for folder in self.table.change_sets)
        broadcast_threshold = get_broadcast_threshold(self.spark)
        if any(total > broadcast_threshold for total in accumulate(sizes)):
            return False
        return (
            2 * changed_keys.select(estimate_size_bytes(changed_keys)).first()[0]
            <= broadcast_threshold
        )


def _glob_alternation(names: Collection) -> str:
    return f"{{{','.join(map(str, names))}}}"
