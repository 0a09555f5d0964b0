"""Fuzzy matching of strings at edit distance 1, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_single_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return pairs from two single-column DataFrames that are one code point edit apart.

    Uses symmetric delete blocking: each string is indexed by itself and by every single-character
    deletion. Two strings are one substitution apart if deleting the same position makes them equal,
    and one insertion apart if a deletion from one equals the other. The join emits only such pairs,
    so a shared domain or name does not create a large block of candidates.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    left_pos = F.col(f"{left_col}_gap")
    right_pos = F.col(f"{right_col}_gap")
    hashes_match = F.col(f"{left_col}_remainder") == F.col(f"{right_col}_remainder")
    is_single_edit = (left_pos == right_pos) | (left_pos == 0) | (right_pos == 0)
    return (
        _with_deletion_hashes(left)
        .join(_with_deletion_hashes(right), hashes_match & is_single_edit)
        .filter(F.levenshtein(left_col, right_col, threshold=1) == 1)
        .select(left_col, right_col)
        .distinct()
    )


def _with_deletion_hashes(df: DataFrame) -> DataFrame:
    """Explode strings into hashes of each single-character deletion; position 0 deletes nothing."""
    (col_name,) = df.columns
    position = F.col(f"{col_name}_gap")
    variant = F.concat(F.left(col_name, position - 1), F.substr(col_name, position + 1))
    # Force a sort-merge join: Spark estimates size before the explode, and would broadcast many
    # times more data than it expects.
    return (
        df.withColumn(
            f"{col_name}_gap", F.explode(F.sequence(F.lit(0), F.length(col_name)))
        )
        .withColumn(f"{col_name}_remainder", F.xxhash64(variant))
        .hint("merge")
    )
