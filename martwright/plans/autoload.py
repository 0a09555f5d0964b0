"""Load CSV exports with an inferred schema, mapping columns by each file's header names."""

import re
from collections.abc import Iterable
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.concurrency import run_in_parallel
from martwright.functions import csv_lines
from martwright.functions.columns import all_of
from martwright.operators.frames import empty_frame, union_all
from martwright.operators.skew import look_up
from martwright.registry import job
from martwright.sources.csv_detection import infer_column_types, try_cast_text
from martwright.sources.csv_files import JudgedLines, filter_data_lines, parse_header
from martwright.sources.parquet import read_source
from martwright.sources.schemas import RAW_SCHEMAS
from martwright.storage.scratch import workspace
from martwright.storage.warehouse import Transaction, Warehouse

NAMESPACE = "detected"
REJECTED_LINES = "quarantine.detected_lines"
UNEXPECTED_HEADERS = "audit.detected_headers"

# Reject reason for a well-formed line with a field that cannot be cast to its column's type.
BAD_TYPE = "bad_type"

_REPORT_SCHEMA = (
    "source_table string, column_name string, stored_type string, loaded_rows bigint,"
    " rejected_rows bigint, null_count bigint, distinct_count bigint"
)
_REJECTED_SCHEMA = "source_table string, file_name string, line_no bigint, line_text string, reject_reason string"


@job
def load_csv_autodetect(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each source's exports with an inferred schema, and profile the stored columns.

    Tables are written to ``detected.<source>``. Names that would need quoting in SQL are sanitized
    with underscores and get a numeric suffix on collision. The report uses the original names.
    """
    lines = read_source(spark, source_dir, "csv_export_lines")
    inferred_columns = (
        infer_column_types(lines)
        .orderBy("source_table", "position", "column_name")
        .collect()
    )
    schemas = {
        name: list(rows)
        for name, rows in groupby(inferred_columns, lambda row: row.source_table)
    }

    with workspace(spark) as checkpoint, Warehouse(
        spark, warehouse_dir
    ).transaction() as transaction:
        headers = checkpoint(
            lines.filter("line_no = 1")
            .select(
                "file_name",
                "source_table",
                parse_header(F.col("line_text")).alias("names"),
            )
            .dropna()
        )
        records = filter_data_lines(lines).drop("source_table")
        records = look_up(records, headers, "file_name", spread_by=F.col("line_no"))

        def load_table(source: str, table: str) -> tuple[DataFrame, DataFrame]:
            validated_df = checkpoint(
                _validate_records(
                    records.filter(F.col("source_table") == source), schemas[source]
                )
            )
            accepted_df = validated_df.filter("reject_reason IS NULL").select("row.*")
            stored_df = transaction.replace(f"{NAMESPACE}.{table}", accepted_df)
            rejected_df = validated_df.filter("reject_reason IS NOT NULL").drop("row")
            return (
                _profile_columns(stored_df, schemas[source], rejected_df.count()),
                rejected_df,
            )

        steps = [
            partial(load_table, *names)
            for names in zip(schemas, _sanitize_names(schemas))
        ]
        _, *results = run_in_parallel(
            spark, partial(_record_unexpected_headers, transaction, lines), *steps
        )
        transaction.replace(
            REJECTED_LINES,
            _union_with_schema(
                spark, _REJECTED_SCHEMA, (result[1] for result in results)
            ),
        )
    return _union_with_schema(spark, _REPORT_SCHEMA, (result[0] for result in results))


def _validate_records(records: DataFrame, columns: list[Row]) -> DataFrame:
    """Parse each record into a typed ``row``, with a ``reject_reason`` and raw text if invalid."""
    line = F.col("line_text")
    header_names = F.transform("names", lambda name: F.coalesce(name, F.lit("")))
    raw_fields = {
        f"text_{index}": csv_lines.field_value(
            F.get(
                "fields",
                F.array_position(header_names, column.column_name or "").cast("int")
                - 1,
            )
        )
        for index, column in enumerate(columns)
    }
    sanitized_names = _sanitize_names(column.column_name for column in columns)
    typed_fields = [
        try_cast_text(raw_col, column.detected_type).alias(name)
        for raw_col, column, name in zip(raw_fields, columns, sanitized_names)
    ]
    has_valid_types = all_of(
        F.col(raw_col).isNull() | F.col("row")[name].isNotNull()
        for raw_col, name in zip(raw_fields, sanitized_names)
    )
    is_well_formed = csv_lines.has_valid_quoting(line) & (
        F.size("fields") == F.size("names")
    )
    reason = F.when(~is_well_formed, csv_lines.BAD_SHAPE).when(
        ~has_valid_types, BAD_TYPE
    )
    return (
        records.withColumn("fields", csv_lines.split_fields(line))
        .withColumns(raw_fields)
        .withColumn("row", F.struct(*typed_fields))
        .withColumn("reject_reason", reason)
        .withColumn("line_text", F.when(F.col("reject_reason").isNotNull(), line))
        .select(
            "source_table", "file_name", "line_no", "line_text", "reject_reason", "row"
        )
    )


def _profile_columns(
    df: DataFrame, columns: list[Row], rejected_count: int
) -> DataFrame:
    def profile_column(column: Row, name: str, stored_type: str) -> Column:
        labels = (column.source_table, column.column_name, stored_type)
        counts = F.count("*"), F.lit(rejected_count), F.count_if(F.col(name).isNull())
        profile = F.struct(*map(F.lit, labels), *counts, F.count_distinct(name))
        return profile.cast(f"struct<{_REPORT_SCHEMA}>")

    profiles = [
        profile_column(column, *name_and_type)
        for column, name_and_type in zip(columns, df.dtypes)
    ]
    return df.agg(F.array(*profiles).alias("columns")).select(F.inline("columns"))


def _record_unexpected_headers(transaction: Transaction, lines: DataFrame) -> None:
    unexpected_headers = union_all(
        JudgedLines(
            table, lines.filter(F.col("source_table") == table)
        ).unexpected_headers()
        for table in RAW_SCHEMAS
    )
    transaction.replace(UNEXPECTED_HEADERS, unexpected_headers)


def _sanitize_names(names: Iterable[str | None]) -> list[str]:
    used_names: dict[str, str] = {}
    for name in names:
        sanitized = re.sub(r"[^A-Za-z0-9_]", "_", name or "").lstrip("_") or "unnamed"
        while sanitized.lower() in used_names:
            sanitized += f"_{len(used_names) + 1}"
        used_names[sanitized.lower()] = sanitized
    return list(used_names.values())


def _union_with_schema(
    spark: SparkSession, schema: str, dfs: Iterable[DataFrame]
) -> DataFrame:
    return union_all([empty_frame(spark, StructType.fromDDL(schema)), *dfs])
