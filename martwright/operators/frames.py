"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.columns import all_of


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping only the left side's join key columns."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def missing_values(column: str, df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return a column's distinct non-null values that are in ``df`` but not in ``reference_df``.

    This uses a single aggregation, so a frequent value is shuffled once per task. An anti-join of
    distinct values does not guarantee that, since the optimizer may push it below the aggregation.
    """
    combined = union_all(
        [df.select(column), reference_df.select(column, F.lit(True).alias("_known"))]
    )
    match_counts = combined.groupBy(column).agg(F.count("_known").alias("_known"))
    return match_counts.filter("_known = 0").select(column).dropna()


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Block filter pushdown on expensive columns so they are not evaluated twice.

    The optimizer inlines an expression into each filter that it pushes down, but cannot push past a
    generator. Filters on other columns are still pushed down to the scan.
    """
    for column in columns:
        df = df.withColumn(column, F.explode(F.array(column)))
    return df


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a job status report, without starting Python workers."""
    records = F.array(
        *[F.struct(*map(F.lit, row)).cast(f"struct<{schema_ddl}>") for row in rows]
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(records))


def count_rows(dfs: dict[str, DataFrame]) -> dict[str, int]:
    """Count the rows of several DataFrames in one Spark query."""
    if not dfs:
        return {}
    tagged = union_all(
        df.select(F.lit(name).alias("frame")) for name, df in dfs.items()
    )
    return dict.fromkeys(dfs, 0) | dict(tagged.groupBy("frame").count().collect())
