"""Helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted because names from settings may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def is_event(*names: str) -> Column:
    """Check whether the event name exactly matches any of ``names``."""
    return col("event_name").isin(*names)


def is_non_empty(column: Column | str) -> Column:
    """Check whether a string column is neither null nor empty."""
    column = as_column(column)
    return column.isNotNull() & (column != "")
