"""The warehouse's raw layer, from which all models are built.

A raw table is a link to external Parquet files until data is loaded into it. From then on it is
managed by the warehouse, and only another load replaces it.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.concurrency import run_in_parallel
from martwright.sources.parquet import check_source, read_source, source_path
from martwright.sources.schemas import PRIMARY_KEYS, RAW_SCHEMAS, check_schema
from martwright.storage.warehouse import Snapshot, Transaction, Warehouse


def raw_name(table: str) -> str:
    """Return a raw table's qualified name in the warehouse and the catalog."""
    return f"raw.{table}"


def import_sources(
    transaction: Transaction, source_dir: str, tables: Iterable[str]
) -> None:
    """Import the raw tables that the warehouse does not manage, and validate all schemas.

    Tables in a Parquet directory are linked. Tables in another warehouse are copied.
    """
    spark = transaction.spark
    upstream = (
        Warehouse(spark, source_dir) if Warehouse.exists(spark, source_dir) else None
    )

    def import_table(table: str) -> None:
        name, schema = raw_name(table), RAW_SCHEMAS[table]
        if transaction.owns(name) or (
            upstream and str(upstream.root) == str(transaction.root)
        ):
            check_schema(table, transaction.read(name).schema)
        elif upstream:
            transaction.replace(name, sound_rows(upstream, table).select(*schema.names))
        else:
            check_source(spark, source_dir, table)
            transaction.link(name, schema, source_path(spark, source_dir, table))

    run_in_parallel(spark, *[partial(import_table, table) for table in tables])


def load_parquet(
    transaction: Transaction, source_dir: str, tables: Iterable[str]
) -> None:
    """Overwrite raw tables with copies of their Parquet sources, discarding any applied changes."""
    spark = transaction.spark

    def load_table(table: str) -> None:
        check_source(spark, source_dir, table)
        transaction.replace(raw_name(table), read_source(spark, source_dir, table))

    run_in_parallel(spark, *[partial(load_table, table) for table in tables])


def load_missing(transaction: Transaction, source_dir: str) -> None:
    """Load the Parquet sources that have no managed table in the warehouse yet."""
    missing_tables = [
        table for table in RAW_SCHEMAS if not transaction.owns(raw_name(table))
    ]
    load_parquet(transaction, source_dir, missing_tables)


def load_unchecked(transaction: Transaction, table: str, rows: DataFrame) -> DataFrame:
    """Overwrite a raw table with rows that may have null or duplicate keys, and return them."""
    stored_rows = transaction.replace(raw_name(table), rows)
    transaction.progress[f"unchecked-{table}"] = transaction.version(raw_name(table))
    return stored_rows


def has_unchecked_keys(tables: Snapshot, table: str) -> bool:
    """Return whether a table has a primary key and was last written by :func:`load_unchecked`."""
    unchecked_version = tables.progress.get(f"unchecked-{table}")
    return table in PRIMARY_KEYS and unchecked_version == tables.version(
        raw_name(table)
    )


def sound_rows(tables: Snapshot, table: str) -> DataFrame:
    """Read a raw table for staging, dropping duplicates and invalid keys if keys are unchecked."""
    rows = tables.read(raw_name(table))
    return (
        drop_duplicates_and_conflicts(rows, table)
        if has_unchecked_keys(tables, table)
        else rows
    )


def valid_rows_relation(tables: Snapshot, table: str) -> str:
    """Return the SQL equivalent of :func:`sound_rows`, for a catalog view's FROM clause."""
    name = raw_name(table)
    return (
        f"({_conflict_free_query(table, name)})"
        if has_unchecked_keys(tables, table)
        else name
    )


def drop_duplicates_and_conflicts(rows: DataFrame, table: str) -> DataFrame:
    """Deduplicate by primary key, dropping null keys and keys with conflicting rows."""
    return rows.sparkSession.sql(_conflict_free_query(table, "{rows}"), rows=rows)


def quarantine_keys(transaction: Transaction, table: str, rows: DataFrame) -> None:
    """Quarantine the distinct rows that have null or conflicting keys, with a ``reject_reason``."""
    key = PRIMARY_KEYS[table]
    reason = F.when(F.col(key).isNull(), "missing_key").otherwise("repeated_key")
    null_keys = rows.filter(F.col(key).isNull())
    conflicts = rows.dropna(subset=key).join(
        drop_duplicates_and_conflicts(rows, table), key, "left_anti"
    )
    rejected = (
        null_keys.unionByName(conflicts).distinct().withColumn("reject_reason", reason)
    )
    transaction.replace(f"quarantine.{table}", rejected)


def _conflict_free_query(table: str, relation: str) -> str:
    key = PRIMARY_KEYS[table]
    row_struct = f"struct({', '.join(RAW_SCHEMAS[table].names)})"
    return (
        f"SELECT lowest.* FROM (SELECT min({row_struct}) AS lowest, max({row_struct}) AS highest"
        f" FROM {relation} WHERE {key} IS NOT NULL GROUP BY {key}) WHERE lowest = highest"
    )
