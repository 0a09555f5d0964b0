"""Exact money arithmetic.

Source and published tables store amounts as doubles, and floating-point sums are order-dependent.
Jobs therefore sum integer cents and convert back once, which makes totals exact and deterministic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName, as_column


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents."""
    return F.rint(as_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to an amount in currency units."""
    return as_column(cents) / 100.0


def total_cents(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum amounts in cents, optionally filtered by ``where``; return 0 if there are none."""
    cents = to_cents(amount)
    return F.coalesce(F.sum(cents if where is None else F.when(where, cents)), F.lit(0))


def total_amount(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Return :func:`total_cents` converted back to currency units."""
    return from_cents(total_cents(amount, where))
