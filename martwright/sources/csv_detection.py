"""Schema inference for CSV exports, based on a full scan of their values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions import csv_lines
from martwright.functions.cleaning import parse_date, parse_timestamp
from martwright.sources.csv_files import filter_data_lines

# Minimum percentage of values that must match a type, so that inference tolerates a few typos.
MIN_FIT_PERCENT = 90

_NUMBER_PATTERNS = {"bigint": r"-?\d{1,18}", "double": csv_lines.DECIMAL_PATTERN}
_PARSERS = {"date": parse_date, "timestamp": parse_timestamp}


def infer_column_types(export_lines: DataFrame) -> DataFrame:
    """Return each source column with its narrowest matching type and count of mismatched values.

    A column's ``position`` is its lowest position in any header.
    """
    type_conditions = _type_conditions("value")
    header_lines = export_lines.filter(F.col("line_no") == 1).withColumn(
        "line_text", F.regexp_replace("line_text", r"\A\x{FEFF}", "")
    )
    header_fields = _fields(header_lines.filter(F.col("line_text") != ""))

    # Pre-aggregate by position so that only the counts are joined to the headers.
    join_keys = ["file_name", "field_count", "position"]
    position_counts = (
        _fields(filter_data_lines(export_lines))
        .groupBy(*join_keys)
        .agg(
            F.count("value").alias("value_count"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in type_conditions.items()
            ],
        )
    )
    column_counts = (
        header_fields.join(position_counts, join_keys, "left")
        .groupBy("source_table", F.col("value").alias("column_name"))
        .agg(
            F.min("position").alias("position"),
            *[
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("value_count", *type_conditions)
            ],
        )
    )

    value_count = F.col("value_count")
    candidates = [
        F.when(
            (value_count > 0) & (F.col(name) * 100 >= value_count * MIN_FIT_PERCENT),
            F.struct(
                F.lit(name).alias("name"), (value_count - F.col(name)).alias("misfits")
            ),
        )
        for name in type_conditions
    ]
    return column_counts.withColumn("type", F.coalesce(*candidates)).select(
        "source_table",
        "column_name",
        F.coalesce("type.name", F.lit("string")).alias("detected_type"),
        "value_count",
        F.zeroifnull("type.misfits").alias("misfit_count"),
        "position",
    )


def try_cast_text(column: str, type_name: str) -> Column:
    """Cast a string column to an inferred type, returning null for values that do not match."""
    if type_name in _NUMBER_PATTERNS:
        return F.when(
            _type_conditions(column)[type_name], F.col(column).try_cast(type_name)
        )
    return (
        F.expr(_PARSERS[type_name](column)) if type_name in _PARSERS else F.col(column)
    )


def _type_conditions(column: str) -> dict[str, Column]:
    """Return the match condition for each candidate type, narrowest type first."""
    return {
        **{
            name: F.col(column).rlike(rf"\A{regex}\z")
            for name, regex in _NUMBER_PATTERNS.items()
        },
        **{name: F.expr(parse(column)).isNotNull() for name, parse in _PARSERS.items()},
    }


def _fields(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per field, skipping lines with invalid quoting."""
    line = F.col("line_text")
    return (
        lines.filter(csv_lines.has_valid_quoting(line))
        .select(
            "source_table", "file_name", csv_lines.split_fields(line).alias("fields")
        )
        .withColumn("field_count", F.size("fields"))
        .select("*", F.posexplode_outer("fields").alias("position", "field"))
        .withColumn("value", csv_lines.field_value(F.col("field")))
        .drop("fields", "field")
    )
