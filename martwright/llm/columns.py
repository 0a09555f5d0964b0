"""Column expressions shared by the operators."""

import itertools
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(column: str) -> Column:
    """Replace nulls in a text column with empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def to_valid_utf8(column: str) -> Column:
    """Sanitize text for Python: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(column))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key() -> Column:
    """Build a document key from ``doc_id`` and a text hash, to handle null or duplicate IDs."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def unused_column_prefix(rows: DataFrame) -> str:
    """Return a prefix that no existing column name starts with."""
    candidates = (f"_step{i}" for i in itertools.count())
    existing = [col.lower() for col in rows.columns]
    return next(
        name for name in candidates if not any(col.startswith(name) for col in existing)
    )


class ColumnSteps:
    """Chains expensive column expressions so that each is evaluated exactly once per row.

    Catalyst may inline a column's expression into every filter and lambda that references it,
    which could re-split a text once per word. It does not inline through generators, so each
    expression is wrapped in a single-element array and exploded as an optimization barrier.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows
        self._names: list[str] = []

    def once(self, expr: Column) -> Column:
        """Evaluate an expression into a temporary column and return that column."""
        temp_col = unused_column_prefix(self._rows)
        self._rows = self._rows.withColumn(temp_col, F.explode(F.array(expr)))
        self._names.append(temp_col)
        return F.col(temp_col)

    def finish(self, **columns: Column) -> DataFrame:
        """Add the given output columns and drop the temporary ones."""
        return self._rows.withColumns(columns).drop(*self._names)
