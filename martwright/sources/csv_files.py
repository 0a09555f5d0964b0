"""CSV sources: reading files, parsing lines and unpacking tables of export lines.

In an export directory, a file belongs to a table if its name or its top-level directory contains
the table name: ``raw_orders.csv``, ``raw_orders_00017.csv`` or ``raw_orders/monday.csv``. Each
file starts with a header and has no multiline records, so large files can be split across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from martwright.functions import csv_lines
from martwright.operators.frames import empty_frame
from martwright.operators.skew import look_up
from martwright.session import fast_file_listing
from martwright.sources.schemas import RAW_SCHEMAS
from martwright.storage.paths import SharedPath
from martwright.storage.scratch import Materializer

_LINEAGE_COLUMNS = ("file_name", "line_no", "line_text")


@dataclass(frozen=True)
class JudgedLines:
    """A table's validated lines, materialized once with their lineage and any ``reject_reason``."""

    table: str
    lines: DataFrame

    @classmethod
    def of(
        cls, table: str, lines: DataFrame, materialize: Materializer
    ) -> "JudgedLines":
        """Validate lines from :func:`read_file_lines`, or lines that already have a ``line_no``."""
        reason = csv_lines.reject_reason(F.col("line_text"), RAW_SCHEMAS[table])
        validated = lines.withColumn("reject_reason", reason)
        return cls(
            table,
            (
                materialize(validated)
                if "line_no" in lines.columns
                else _number(validated, materialize)
            ),
        )

    def records(self) -> DataFrame:
        """Parse each record into the table's columns, which are null for rejected records."""
        fields = F.when(
            F.col("reject_reason").isNull(), csv_lines.split_fields(F.col("line_text"))
        )
        typed_columns = [
            csv_lines.field_value(F.get("fields", position))
            .cast(field.dataType)
            .alias(field.name)
            for position, field in enumerate(RAW_SCHEMAS[self.table])
        ]
        parsed_lines = filter_data_lines(self.lines).withColumn("fields", fields)
        return parsed_lines.select(
            "file_name", "line_no", *typed_columns, "reject_reason"
        )

    def accepted(self) -> DataFrame:
        """Return the valid records with the raw table's schema."""
        return (
            self.records()
            .filter("reject_reason IS NULL")
            .select(*RAW_SCHEMAS[self.table].names)
        )

    def rejected(self) -> DataFrame:
        """Return the rejected records with their lineage, raw text and reject reason."""
        rejected = filter_data_lines(self.lines).filter("reject_reason IS NOT NULL")
        return rejected.select(self._source(), *_LINEAGE_COLUMNS, "reject_reason")

    def unexpected_headers(self) -> DataFrame:
        """Return the headers that do not match the table's column names and order."""
        names = parse_header(F.col("line_text"))
        mismatched = self.lines.filter(
            (F.col("line_no") == 1)
            & ~names.eqNullSafe(F.lit(RAW_SCHEMAS[self.table].names))
        )
        return mismatched.select(
            self._source(), "file_name", F.col("line_text").alias("header")
        )

    def _source(self) -> Column:
        return F.lit(self.table).alias("source_table")


def read_file_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Return each line's ``file_name``, ``line_text`` and the start offset of its file split."""
    line = F.col("value")
    stripped_line = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("piece_start"),
        stripped_line.alias("line_text"),
    )


def read_lines(spark: SparkSession, csv_dir: str, table: str) -> DataFrame:
    """Read a table's files from an export directory using :func:`read_file_lines`."""
    folder = SharedPath(spark, csv_dir)
    pattern = f"*{table}*"
    if not folder.count(pattern):
        schema_ddl = "file_name string, piece_start bigint, line_text string"
        return empty_frame(spark, StructType.fromDDL(schema_ddl))
    with fast_file_listing(spark):
        return read_file_lines(spark.read, str(folder / pattern))


def parse_header(line: Column) -> Column:
    """Return the column names in a header line, or null if it is empty or has invalid quoting."""
    text = F.regexp_replace(line, r"\A\x{FEFF}", "")
    names = F.transform(csv_lines.split_fields(text), csv_lines.field_value)
    return F.when((text != "") & csv_lines.has_valid_quoting(text), names)


def filter_data_lines(export_lines: DataFrame) -> DataFrame:
    """Return the numbered lines that are neither headers nor empty."""
    return export_lines.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))


def unpack_exports(export_lines: DataFrame, table: str, folder: SharedPath) -> None:
    """Write one table's lines from ``export_lines`` as CSV files in a new directory.

    Each line is prefixed with its source file name and line number. This lets every task write its
    own partition without a shuffle, while preserving record lineage.
    """
    lines = export_lines.filter(
        (F.col("source_table") == table) & F.col("line_text").isNotNull()
    )
    prefixed_line = F.concat_ws(",", F.url_encode("file_name"), "line_no", "line_text")
    lines.select(prefixed_line).write.text(str(folder))


def with_lineage(unpacked_lines: DataFrame) -> DataFrame:
    """Restore the lineage of :func:`unpack_exports` output read by :func:`read_file_lines`."""
    fields = F.split("line_text", ",", 3)
    return unpacked_lines.select(
        F.url_decode(fields[0]), fields[1].cast("bigint"), fields[2]
    ).toDF(*_LINEAGE_COLUMNS)


def _number(lines: DataFrame, materialize: Materializer) -> DataFrame:
    """Materialize lines and derive ``line_no`` from per-task row IDs and per-split offsets."""
    file_split = F.struct("file_name", "piece_start").alias("piece")
    indexed = materialize(
        lines.select("*", file_split, F.monotonically_increasing_id().alias("row_no"))
    )
    file_window = Window.partitionBy("piece.file_name").orderBy("piece.piece_start")
    offsets = materialize(
        indexed.groupBy("piece")
        .agg(F.count("*").alias("lines"), F.max("row_no").alias("last_row_no"))
        .select(
            "piece",
            (F.sum("lines").over(file_window) - F.col("last_row_no")).alias("shift"),
        )
    )
    with_offsets = look_up(indexed, offsets, "piece", spread_by=F.col("row_no"))
    return with_offsets.withColumn("line_no", F.col("row_no") + F.col("shift"))
