"""Key lookups on hash-bucketed tables, with bucket pruning."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.skew import (
    HotKeys,
    get_broadcast_threshold,
    estimate_size_bytes,
)
from martwright.storage.tables import Layout, bucket_of
from martwright.storage.warehouse import Snapshot

BUCKETS_OPTION = "spark.martwright.buckets"
DEFAULT_BUCKETS = 8

# Every bucket count divides this value, so a batch's hashes can be reused for all tables.
MAX_BUCKETS = 1 << 16

# The number of bits in a Spark bitmap.
_BITMAP_BITS = 1 << 15


def bucketed_layout(
    spark: SparkSession, column: str, key: tuple[str, ...], *order_by: str
) -> Layout:
    """Return a table layout bucketed by the lookup ``column``, with ``key`` as the merge key."""
    num_buckets = int(spark.conf.get(BUCKETS_OPTION, str(DEFAULT_BUCKETS)))
    if num_buckets < 1 or MAX_BUCKETS % num_buckets:
        raise ValueError(f"{BUCKETS_OPTION} must be a power of two up to {MAX_BUCKETS}")
    return Layout(key, column, num_buckets, order_by)


@dataclass(frozen=True)
class Wanted:
    """Lookup keys, which may include null. Falsy when empty."""

    values: DataFrame
    hashes: frozenset[int]
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Wanted":
        """Collect a column's estimated size and bucket hashes. ``df`` should be cheap to reread."""
        values = df.select(F.col(column).alias("_value"))
        bitmap, size = values.select(
            _bucket_bitmap("_value"), estimate_size_bytes(values)
        ).first()
        bits = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")
        hashes = frozenset(np.flatnonzero(bits).tolist())
        return cls(values, hashes, size <= get_broadcast_threshold(df.sparkSession))

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def buckets(self, layout: Layout) -> list[int] | None:
        """Return the buckets that may contain the keys, or None if the table is not bucketed."""
        return (
            sorted({h % layout.buckets for h in self.hashes})
            if layout.buckets
            else None
        )

    def rows_in(
        self, snapshot: Snapshot, name: str, column: str, unique: bool = False
    ) -> DataFrame:
        """Read a table filtered by :meth:`narrow`, pruning buckets where possible."""
        layout = snapshot.layout(name)
        buckets = self.buckets(layout) if layout.partition_by == column else None
        return snapshot.read(name, buckets, lambda df: self.narrow(df, column, unique))

    def narrow(self, df: DataFrame, column: str, unique: bool = False) -> DataFrame:
        """Semi-join ``df`` to the keys, by broadcast if they are small or else with skew handling.

        A ``unique`` column has no hot keys, so the count that detects them is skipped.
        """
        if self.is_small:
            join_condition = F.col(column).eqNullSafe(F.col("_value"))
            return df.join(F.broadcast(self.values), join_condition, "left_semi")
        hot_keys = HotKeys() if unique else HotKeys.of(df, column)
        return hot_keys.keep_listed(df, column, self.values)


def _bucket_bitmap(column: str) -> Column:
    """Aggregate the buckets in use into a bitmap, which takes 8 KB for any number of values."""
    bucket = bucket_of(column, MAX_BUCKETS)
    bit_positions = [
        F.when(bucket.between(offset, offset + _BITMAP_BITS - 1), bucket - offset)
        for offset in range(0, MAX_BUCKETS, _BITMAP_BITS)
    ]
    return F.concat(*map(F.bitmap_construct_agg, bit_positions))
