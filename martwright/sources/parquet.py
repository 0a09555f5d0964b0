"""Parquet sources: one file or directory named ``<table>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.schemas import SCHEMAS, check_schema
from martwright.storage.paths import SharedPath


def source_path(spark: SparkSession, source_dir: str, table: str) -> SharedPath:
    """Return the path of a source table."""
    return SharedPath(spark, source_dir) / f"{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        str(source_path(spark, source_dir, table))
    )


def check_source(spark: SparkSession, source_dir: str, table: str) -> None:
    """Raise on a schema mismatch in a table's files, since missing columns would read as nulls."""
    check_schema(
        table, spark.read.parquet(str(source_path(spark, source_dir, table))).schema
    )
