"""Column expressions for sums, ratios and monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

# Dollar sums closer to zero than this tolerance are floating-point rounding error.
HALF_CENT = 0.005


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return zero_if_null(F.sum(value))


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two count or dollar columns, returning null if the denominator is below half a cent."""
    return when(col(denominator) >= HALF_CENT, col(numerator) / col(denominator))


def to_cents(dollars: str) -> Column:
    """Convert a dollar column to integer cents, rounding half away from zero."""
    return (col(dollars).cast("decimal(30, 2)") * 100).cast("long")
