"""Strict parsing of single CSV lines.

Spark's CSV parser repairs unescaped and unclosed quotes and accepts ``1e3`` or ``NaN`` as numbers.
Loads must quarantine such lines instead, so this module validates them against a strict grammar.
Possessive quantifiers keep matching time linear in the line length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

# Reject reasons: invalid quoting or field count (BAD_SHAPE), or a non-numeric amount (BAD_AMOUNT).
BAD_SHAPE = "bad_shape"
BAD_AMOUNT = "bad_amount"

DECIMAL_PATTERN = r"-?\d++(?:\.\d++)?"

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_AMOUNT_FIELD_PATTERN = rf'(?:"(?:{DECIMAL_PATTERN})?"|(?:{DECIMAL_PATTERN})?)'


def has_valid_quoting(line: Column) -> Column:
    """Return whether every quote in the line encloses a field or is escaped by doubling."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def split_fields(line: Column) -> Column:
    """Split a line with valid quoting into fields, preserving their quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def field_value(field: Column) -> Column:
    """Return a field's unquoted, unescaped value, or null if it is empty."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def reject_reason(line: Column, schema: StructType) -> Column:
    """Validate a line against the schema and return its reject reason, or null if it is valid."""
    field_patterns = [
        _AMOUNT_FIELD_PATTERN if field.dataType == DoubleType() else _FIELD_PATTERN
        for field in schema
    ]
    return (
        F.when(line.rlike(_record_pattern(field_patterns)), None)
        .when(line.rlike(_record_pattern([_FIELD_PATTERN] * len(schema))), BAD_AMOUNT)
        .otherwise(BAD_SHAPE)
    )


def _record_pattern(field_patterns: list[str]) -> str:
    return r"\A" + ",".join(field_patterns) + r"\z"
