"""Generic data quality tests. Each returns its failing rows, so an empty result is a pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.money import from_cents, to_cents
from martwright.operators.frames import count_rows, missing_values, union_all

# Maximum absolute difference at which two totals still match.
TOLERANCE_CENTS = 1


class DataQualityError(RuntimeError):
    """Raised when a table fails a data quality test required for publishing."""


def unique_combination(df: DataFrame, *columns: str) -> DataFrame:
    """Return duplicate value combinations in the given columns, treating nulls as equal."""
    return (
        df.groupBy(*columns)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def unique(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once."""
    return unique_combination(df.filter(F.col(column).isNotNull()), column)


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows in which the column is null."""
    return df.filter(F.col(column).isNull())


def accepted_values(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Return each non-null value that is not in ``allowed``, with its row count."""
    return (
        df.filter(~F.col(column).isin(*allowed))
        .groupBy(F.col(column).alias("bad_value"))
        .agg(F.count("*").alias("row_count"))
    )


def relationship(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return the non-null foreign key values in ``child`` that are missing from ``parent``."""
    return missing_values(column, child, parent)


def compare_totals(aggregates: dict[str, DataFrame], sales: DataFrame) -> DataFrame:
    """Compare the sum of each single-column aggregate with the total ``net_amount`` of ``sales``.

    Returns one row per aggregate with a ``passed`` flag. An empty input sums to null and passes.
    """
    inputs = {**aggregates, "fact": sales.select("net_amount")}
    totals = union_all(
        df.select(to_cents(df.columns[0]).alias(name)) for name, df in inputs.items()
    ).agg(*[F.sum(name).alias(name) for name in inputs])
    difference = F.abs(F.col("total") - F.col("fact"))
    return totals.unpivot("fact", list(aggregates), "model", "total").select(
        "model",
        from_cents("total").alias("aggregate_total"),
        from_cents("fact").alias("fact_total"),
        from_cents(difference).alias("difference"),
        F.coalesce(difference <= TOLERANCE_CENTS, F.lit(True)).alias("passed"),
    )


def totals_match(model: str, amounts: DataFrame, sales: DataFrame) -> DataFrame:
    """Return a comparison row if the aggregate and sales totals differ beyond the tolerance."""
    return compare_totals({model: amounts}, sales).filter("NOT passed")


def compare_rows(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return a one-row diff summary: the actual ``row_count`` and missing and surplus row counts.

    Rows are compared by a 128-bit hash of all columns to avoid shuffling full rows.
    """
    # xxhash64 skips nulls, so null flags are needed to detect a value shifted to another column.
    hash_inputs = [
        expr for name in actual.columns for expr in (F.isnull(name), F.col(name))
    ]
    row_hash = [
        F.xxhash64(F.lit(salt), *hash_inputs).alias(f"_half_{salt}") for salt in (1, 2)
    ]
    count_diff = F.col("_actual") - F.col("_expected")
    inputs = [
        actual.selectExpr("*", "1 AS _actual"),
        expected.selectExpr("*", "1 AS _expected"),
    ]
    return (
        union_all(inputs)
        .groupBy(*row_hash)
        .agg(
            F.count("_actual").alias("_actual"), F.count("_expected").alias("_expected")
        )
        .agg(
            F.sum("_actual").alias("row_count"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("surplus_rows"),
        )
        .fillna(0)
        .selectExpr("*", "missing_rows + surplus_rows = 0 AS passed")
    )


def assert_tests_pass(**tests: DataFrame) -> None:
    """Raise ``DataQualityError`` if any of the named tests has failing rows."""
    failed = {
        name: failures for name, failures in count_rows(tests).items() if failures
    }
    if failed:
        raise DataQualityError(f"failing rows per test: {failed}")
