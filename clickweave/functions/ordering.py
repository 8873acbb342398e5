"""Aggregate expressions for first and last values.

These take the min or max of structs whose leading fields are the sort keys. Unlike window functions, they are
partially aggregated before the shuffle, so a session or client of any size shuffles one row per task. Duplicate
events do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

EVENT_ORDER = ("event_timestamp", "event_id")


def first_row(
    *fields: Column | str,
    where: Column | None = None,
    order: Sequence[str] = EVENT_ORDER,
) -> Column:
    """Return a struct of the ``order`` columns and ``fields`` from the first row matching ``where``, or null."""
    return F.min(sortable_struct(fields, where, order))


def last_row(
    *fields: Column | str,
    where: Column | None = None,
    order: Sequence[str] = EVENT_ORDER,
) -> Column:
    """Return a struct of the ``order`` columns and ``fields`` from the last row matching ``where``, or null."""
    return F.max(sortable_struct(fields, where, order))


def sortable_struct(
    fields: Sequence[Column | str],
    where: Column | None,
    order: Sequence[str] = EVENT_ORDER,
) -> Column:
    """Build the struct that ``first_row`` and ``last_row`` compare. It is null for rows that do not match ``where``."""
    row = struct(*order, *fields)
    return row if where is None else when(where, row)
