"""Hot key detection and salted joins for skewed data.

A trade account or a default browser id can account for a third of a table. The operators in this
package count rows per key first and handle the few hot keys separately. Which keys are classified
as hot affects only how the work is partitioned, never the result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Minimum row count for a hot key. Can be overridden in the session config.
HOT_KEY_ROWS_OPTION = "spark.martwright.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# A hot key must also have at least total_rows / num_tasks rows, where num_tasks is the larger of
# this value and the shuffle partition count. This caps the number of hot keys at num_tasks.
FEWEST_TASKS = 1000

# Number of salt values per hot key in a salted join.
NUM_SALTS = 1024

# A lookup table is broadcast only if its size has been estimated and is at most this many bytes.
BROADCAST_BYTES_OPTION = "spark.martwright.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 8 << 20


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a column's hot keys, which may include null. Falsy when empty."""

    hashes: tuple[int, ...] = ()

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "HotKeys":
        """Detect hot keys eagerly, reading only the key column and shuffling only counts."""
        conf = rows.sparkSession.conf
        min_rows = int(conf.get(HOT_KEY_ROWS_OPTION, str(DEFAULT_HOT_KEY_ROWS)))
        num_tasks = max(FEWEST_TASKS, int(conf.get("spark.sql.shuffle.partitions")))
        # The rollup adds a grand total row, which sorts first.
        counts = rows.select(F.xxhash64(key).alias("hash")).rollup("hash").count()
        candidates = counts.filter(F.col("count") >= min_rows).orderBy(
            F.desc("count"), "hash"
        )
        (_, total_rows), *key_counts = candidates.take(num_tasks + 1) or [(None, 0)]
        return cls(
            tuple(
                sorted(
                    key_hash
                    for key_hash, count in key_counts
                    if count * num_tasks >= total_rows
                )
            )
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def include(self, key: str) -> Column:
        """Return a predicate that is true for hot keys and never evaluates to null."""
        hashes_sql = ", ".join(map(str, self.hashes))
        return (
            F.expr(f"xxhash64(`{key}`) IN ({hashes_sql})")
            if hashes_sql
            else F.lit(False)
        )

    def left_join(
        self,
        fact_df: DataFrame,
        lookup_df: DataFrame,
        keys: tuple[str, str],
        spread_by: Column,
        reach: tuple[Column, Column] | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Left-join facts to a lookup table, salting hot keys to spread them across tasks.

        Lookup rows with a hot key are replicated for every salt they can match. Without hot keys
        this is a plain join. Joins with the same key and ``spread_by`` share one shuffle.

        Args:
            fact_df: the skewed side of the join.
            lookup_df: the lookup table.
            keys: the join key columns of ``fact_df`` and ``lookup_df``. The names must differ.
            spread_by: an integer expression to salt by, which varies among the facts of one key.
            reach: the minimum and maximum ``spread_by`` that a lookup row can match. If either is
                null, the row is replicated for all salts.
            where: an additional join condition.
        """
        fact_key, lookup_key = keys
        condition = [
            F.col(fact_key) == F.col(lookup_key),
            *([] if where is None else [where]),
        ]
        if not self:
            return fact_df.join(lookup_df, condition, "left")

        salts = F.sequence(F.lit(1), F.lit(NUM_SALTS))
        if reach:
            lower, upper = reach
            salts = F.when(
                upper - lower < NUM_SALTS, F.sequence(lower, upper)
            ).otherwise(salts)
        lookup_salt = F.explode_outer(F.when(self.include(lookup_key), salts))
        condition.append(
            _salt(F.when(self.include(fact_key), spread_by)) == _salt(F.col("_piece"))
        )
        return fact_df.join(
            lookup_df.withColumn("_piece", lookup_salt), condition, "left"
        ).drop("_piece")

    def keep_listed(self, rows: DataFrame, key: str, values: DataFrame) -> DataFrame:
        """Filter to rows whose key has a null-safe match in the single column of ``values``.

        The salt for hot keys is computed before the shuffle, so columns that are unused downstream
        can be pruned instead of shuffled.
        """
        keys_df = values.toDF("_listed").distinct()
        condition = F.col(key).eqNullSafe(F.col("_listed"))
        if self:
            salts = F.when(
                self.include("_listed"), F.sequence(F.lit(1), F.lit(NUM_SALTS))
            )
            keys_df = keys_df.withColumn("_piece", F.explode_outer(salts))
            rows = rows.withColumn(
                "_salt", _salt(F.when(self.include(key), F.hash(*rows.columns)))
            )
            condition &= F.col("_salt") == _salt(F.col("_piece"))
        return rows.join(keys_df, condition).drop("_listed", "_piece", "_salt")


def look_up(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: Column | None = None
) -> DataFrame:
    """Left-join rows to a materialized lookup table on a shared key column, handling skew.

    The lookup table is broadcast if its estimated size is small enough. Otherwise the hot keys of
    ``rows`` are salted by ``spread_by``, as in :meth:`HotKeys.left_join`. Omit ``spread_by`` to
    skip hot key detection when the keys of ``rows`` are unique.
    """
    if lookup_df.select(estimate_size_bytes(lookup_df)).first()[
        0
    ] <= get_broadcast_threshold(rows.sparkSession):
        return rows.join(F.broadcast(lookup_df), key, "left")
    hot_keys = HotKeys() if spread_by is None else HotKeys.of(rows, key)
    lookup_key = f"{key}_wanted"
    renamed_df = lookup_df.withColumnRenamed(key, lookup_key)
    return hot_keys.left_join(rows, renamed_df, (key, lookup_key), spread_by).drop(
        lookup_key
    )


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, key: str, spread_by: Column | None = None
) -> DataFrame:
    """Semi-join rows to a materialized set of distinct keys, using :func:`look_up`."""
    flagged_df = look_up(
        rows, keys.select(key, F.lit(True).alias("_listed")), key, spread_by
    )
    return flagged_df.filter("_listed").select(*rows.columns)


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates size in bytes from rows cast to strings."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + 8 * len(df.columns)
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size to broadcast, as measured by :func:`estimate_size_bytes`."""
    return int(spark.conf.get(BROADCAST_BYTES_OPTION, str(DEFAULT_BROADCAST_BYTES)))


def _salt(value: Column) -> Column:
    return F.coalesce(F.pmod(value, F.lit(NUM_SALTS)), F.lit(0))
