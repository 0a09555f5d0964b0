"""General-purpose column helpers."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Replaces nulls in surrogate key inputs so that null and '' hash differently.
_NULL_PLACEHOLDER = "<null>"


def as_column(value: ColumnOrName) -> Column:
    """Coerce a Column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Return the MD5 of the ``-``-separated column values, a key that is stable across rebuilds."""
    strings = [
        F.coalesce(as_column(col).cast("string"), F.lit(_NULL_PLACEHOLDER))
        for col in cols
    ]
    return F.md5(F.concat_ws("-", *strings))


def url_path(url: ColumnOrName) -> Column:
    """Return a URL without its query string and fragment."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)
