"""Spark catalog registration of warehouse tables and views for SQL users and dashboards.

Catalog tables are external: they only reference directories, so altering or dropping an entry never
touches data. Entries that were not created by this library are never replaced.
"""

import hashlib
import threading
from collections.abc import Mapping
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.catalog import Table
from pyspark.sql.types import StructType

from martwright.concurrency import run_in_parallel
from martwright.session import fast_file_listing
from martwright.storage.paths import SharedPath
from martwright.storage.tables import TableFiles

# Tables in this namespace hold internal job state and are not registered in the catalog.
PRIVATE_NAMESPACE = "state"

_OWNER_COMMENT = "Published by martwright"
_LOCK = threading.Lock()


class NameConflictError(RuntimeError):
    """Raised when a catalog name is taken by a table or view that this library does not own."""


def publish(
    spark: SparkSession,
    root: SharedPath,
    tables: Mapping[str, TableFiles],
    views: Mapping[str, str],
) -> None:
    """Register tables, then the views that depend on them, in the catalog as ``namespace.name``."""
    public_tables = {
        name: files
        for name, files in tables.items()
        if _namespace(name) != PRIVATE_NAMESPACE and files.table.folders
    }
    with _LOCK, fast_file_listing(spark):
        for namespace in {_namespace(name) for name in (*public_tables, *views)}:
            if not spark.catalog.databaseExists(namespace):
                location = _quote_literal(str(root / namespace))
                spark.sql(
                    f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {location}"
                )
        run_in_parallel(
            spark,
            *[
                partial(_publish_current_rows, spark, *table)
                for table in public_tables.items()
            ],
        )
        run_in_parallel(
            spark, *[partial(_publish_view, spark, *view) for view in views.items()]
        )


def _publish_current_rows(spark: SparkSession, name: str, files: TableFiles) -> None:
    """Publish a table's current rows under its catalog name.

    A keyed table is always published as a view, even when it has no change sets. A merge or
    compaction then only updates the underlying table's location, so the name stays available.
    """
    table = files.table
    if not table.layout.key:
        _publish_table(spark, name, table.schema, files)
        return
    changelog_table = f"{name}_with_changes"
    _publish_table(spark, changelog_table, table.change_schema, files)
    query = (
        f"SELECT {', '.join(table.schema.names)} FROM {changelog_table} AS row"
        f" ANTI JOIN {changelog_table} AS later ON {table.superseded} WHERE row._deleted IS NOT TRUE"
    )
    owner_comment = _build_owner_comment(query + table.schema.simpleString())
    entry = _get_owned_entry(spark, name)
    if not entry or entry.description != owner_comment:
        _publish_view(spark, name, query, owner_comment)


def _publish_table(
    spark: SparkSession, name: str, schema: StructType, files: TableFiles
) -> None:
    """Register an external Parquet table, updating only its location if the definition is unchanged."""
    columns = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    definition = f"({columns}) USING parquet OPTIONS ({files.table.read_option} true)"
    owner_comment = _build_owner_comment(definition)
    location = _quote_literal(files.pattern())
    entry = _get_owned_entry(spark, name)
    if entry and entry.description == owner_comment:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        return
    if entry:
        spark.sql(f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {name}")
    spark.sql(
        f"CREATE TABLE {name} {definition} COMMENT '{owner_comment}' LOCATION {location}"
    )


def _publish_view(
    spark: SparkSession, name: str, query: str, note: str = _OWNER_COMMENT
) -> None:
    entry = _get_owned_entry(spark, name)
    if entry and entry.tableType != "VIEW":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} COMMENT '{note}' AS {query}")


def _build_owner_comment(definition: str) -> str:
    return f"{_OWNER_COMMENT}, layout {hashlib.sha256(definition.encode()).hexdigest()[:12]}"


def _get_owned_entry(spark: SparkSession, name: str) -> Table | None:
    if not spark.catalog.tableExists(name):
        return None
    entry = spark.catalog.getTable(name)
    if entry.tableType == "MANAGED" or not (entry.description or "").startswith(
        _OWNER_COMMENT
    ):
        raise NameConflictError(f"{name} exists and was not published by this library")
    return entry


def _namespace(name: str) -> str:
    return name.partition(".")[0]


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
