"""Load CSV exports into the raw tables as a full refresh.

The jobs read exports from the ``csv_export_lines`` table. For a folder of CSV files, call
:func:`load_csv_folder` or :func:`build_from_csv`. Fields are mapped to columns by position, so
files with unexpected headers are still loaded, but are recorded in ``audit.csv_headers``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.concurrency import run_in_parallel
from martwright.models.star import StarSchema
from martwright.operators.frames import literal_frame, union_all
from martwright.plans.build import build_warehouse, summarize_stored_models, rebuild
from martwright.plans.marts import FCT_ORDERS
from martwright.registry import job
from martwright.sources import csv_files, raw
from martwright.sources.csv_detection import infer_column_types
from martwright.sources.csv_files import JudgedLines
from martwright.sources.parquet import read_source
from martwright.sources.schemas import PRIMARY_KEYS, RAW_SCHEMAS
from martwright.storage.scratch import materialize, temporary_folder, workspace
from martwright.storage.warehouse import Transaction, Warehouse

REJECTED_LINES = "quarantine.csv_lines"
UNEXPECTED_HEADERS = "audit.csv_headers"


@job
def load_raw_csv(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace the four raw tables from CSV exports, and count files, loaded and rejected rows."""
    export_lines = read_source(spark, source_dir, "csv_export_lines")
    with Warehouse(spark, warehouse_dir).transaction() as transaction:
        row_counts = load_csv_folder(
            transaction, _unpack_to_csv_folder(export_lines), unpacked=True
        )
    file_counts = export_lines.groupBy("source_table").agg(
        F.count_distinct("file_name").alias("files")
    )
    return row_counts.join(file_counts, "source_table", "left").select(
        "source_table",
        F.zeroifnull("files").alias("file_count"),
        "loaded_rows",
        "rejected_rows",
    )


@job
def load_orders_csv(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace the raw orders from their exports, and return each line's validation result."""
    table = "raw_orders"
    export_lines = read_source(spark, source_dir, "csv_export_lines")
    lines = JudgedLines.of(
        table, export_lines.filter(F.col("source_table") == table), materialize
    )
    with Warehouse(spark, warehouse_dir).transaction() as transaction:
        run_in_parallel(
            spark,
            lambda: raw.load_unchecked(transaction, table, lines.accepted()),
            lambda: transaction.replace("quarantine.order_lines", lines.rejected()),
            lambda: transaction.replace(
                "audit.order_headers", lines.unexpected_headers()
            ),
        )
    return lines.records()


@job
def detect_csv_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer the columns and types of the CSV exports, for review before declaring a schema."""
    return infer_column_types(read_source(spark, source_dir, "csv_export_lines")).drop(
        "position"
    )


@job
def csv_to_revenue_daily(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and test the warehouse from CSV exports, and return its daily revenue."""
    csv_dir = _unpack_to_csv_folder(read_source(spark, source_dir, "csv_export_lines"))
    return build_from_csv(
        Warehouse(spark, warehouse_dir), csv_dir, unpacked=True
    ).agg_revenue_daily


@job
def load_then_build(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh a warehouse in two runs, a CSV load and a rebuild, and summarize its tables.

    If the warehouse has not been built yet, it is first bootstrapped from the source's raw tables.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.has(FCT_ORDERS):
        with warehouse.transaction() as transaction:
            raw.load_missing(transaction, source_dir)
            rebuild(transaction)

    root = str(warehouse.root)
    load_raw_csv(spark, source_dir, root)
    build_warehouse(spark, root, root)

    snapshot = Warehouse(spark, root)
    raw_summaries = [
        snapshot.read(raw.raw_name(table)).selectExpr(
            f"'{table}' AS model", "'raw' AS layer", "count(*) AS row_count"
        )
        for table in RAW_SCHEMAS
    ]
    summary_df = union_all([*raw_summaries, summarize_stored_models(snapshot)])
    return summary_df.selectExpr(
        "model AS table_name", "layer", "row_count", "net_total"
    )


def build_from_csv(
    warehouse: Warehouse, csv_dir: str, unpacked: bool = False
) -> StarSchema:
    """Load a CSV folder with primary keys enforced, then build, test and publish every model."""
    with warehouse.transaction() as transaction:
        load_csv_folder(transaction, csv_dir, enforce_keys=True, unpacked=unpacked)
        return rebuild(transaction)


def load_csv_folder(
    transaction: Transaction,
    csv_dir: str,
    enforce_keys: bool = False,
    unpacked: bool = False,
) -> DataFrame:
    """Replace the raw tables and quarantined lines, and return loaded and rejected row counts.

    Args:
        transaction: the transaction to write in. Changes applied by feeds are overwritten.
        csv_dir: the folder of exports. Each file is read once.
        enforce_keys: deduplicate identical rows, and move customers and orders with a missing or
            conflicting id to ``quarantine.<table>``. If false, this is deferred to the build.
        unpacked: whether the files come from :func:`csv_files.unpack_exports`.
    """
    spark = transaction.spark

    def read_and_validate(table: str) -> JudgedLines:
        lines = csv_files.read_lines(spark, csv_dir, table)
        return JudgedLines.of(
            table, csv_files.with_lineage(lines) if unpacked else lines, checkpoint
        )

    def load_table(lines: JudgedLines) -> DataFrame:
        table, accepted_df = lines.table, lines.accepted()
        if not enforce_keys:
            stored_df = raw.load_unchecked(transaction, table, accepted_df)
        elif table in PRIMARY_KEYS:
            raw.quarantine_keys(transaction, table, accepted_df)
            stored_df = transaction.replace(
                raw.raw_name(table),
                raw.drop_duplicates_and_conflicts(accepted_df, table),
            )
        else:
            stored_df = transaction.replace(raw.raw_name(table), accepted_df.distinct())
        return stored_df.select(
            F.lit(table).alias("source_table"), F.lit(True).alias("loaded")
        )

    with workspace(spark) as checkpoint:
        validated_lines = run_in_parallel(
            spark, *[partial(read_and_validate, table) for table in RAW_SCHEMAS]
        )
        unexpected_headers = union_all(
            lines.unexpected_headers() for lines in validated_lines
        )
        rejected_df = union_all(lines.rejected() for lines in validated_lines)
        _, *stored_dfs = run_in_parallel(
            spark,
            partial(transaction.replace, UNEXPECTED_HEADERS, unexpected_headers),
            partial(transaction.replace, REJECTED_LINES, rejected_df),
            *[partial(load_table, lines) for lines in validated_lines],
        )
    table_names_df = literal_frame(
        spark, [(table,) for table in RAW_SCHEMAS], "source_table string"
    )
    return (
        union_all([table_names_df, *stored_dfs])
        .groupBy("source_table")
        .agg(
            F.count("loaded").alias("loaded_rows"),
            F.count("reject_reason").alias("rejected_rows"),
        )
    )


def _unpack_to_csv_folder(export_lines: DataFrame) -> str:
    """Write the export lines to a temporary folder of CSV files, and return its path."""
    spark = export_lines.sparkSession
    folder = temporary_folder(spark, "csv")
    unpack = partial(csv_files.unpack_exports, export_lines)
    run_in_parallel(
        spark, *[partial(unpack, table, folder / table) for table in RAW_SCHEMAS]
    )
    return str(folder)
