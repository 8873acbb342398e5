"""Last non-direct attribution: credit a direct visit to the client's latest non-direct visit in a lookback window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from clickweave.functions.times import MICROS_PER_DAY
from clickweave.functions.traffic import DIRECT_MEDIUM, DIRECT_SOURCE
from clickweave.keys import CLIENT_KEY, SESSION_DAY_KEY
from clickweave.operators.timelines import Timelines

TABLE_COLUMNS = (
    *SESSION_DAY_KEY,
    "touch_session_id",
    "touch_date",
    "last_non_direct_source",
    "last_non_direct_medium",
    "last_non_direct_campaign",
)
SALES_COLUMNS = ("purchase_count", "sum_event_value_in_usd")

_START_COLUMN = "session_partition_timestamp"
_TOUCH_KEY = ("session_id", "session_partition_date")


def attribute_last_non_direct(session_days: DataFrame, lookback_days: int) -> DataFrame:
    """Return the last non-direct touch for each session day summary, with its source, medium and campaign."""
    days_with_touch = with_latest_touch(
        session_days, of_touch=[*_TOUCH_KEY, "session_campaign"]
    )
    return _with_touch_columns(
        apply_lookback_window(days_with_touch, lit(lookback_days))
    ).select(*TABLE_COLUMNS)


def attribute(session_days: DataFrame, lookback_days: int) -> DataFrame:
    """Extend ``attribute_last_non_direct`` with each day's sales and ``touch_location``, the touch's landing URL.

    Carrying these columns through avoids joining the daily fact and dimension tables afterwards.
    """
    days_with_touch = with_latest_touch(
        session_days,
        [*_TOUCH_KEY, "session_campaign", "first_page_location"],
        own=SALES_COLUMNS,
    )
    location = col("touch.first_page_location").alias("touch_location")
    return _with_touch_columns(
        apply_lookback_window(days_with_touch, lit(lookback_days))
    ).select(*TABLE_COLUMNS, *SALES_COLUMNS, location)


def with_latest_touch(
    session_days: DataFrame,
    of_touch: Sequence[str] = (),
    own: Sequence[str] = (),
    visitor: Sequence[str] = CLIENT_KEY,
) -> DataFrame:
    """Add ``touch``, the visitor's latest non-direct session day as of each row, with no lookback limit.

    ``touch`` is a struct of that day's start timestamp, source, medium and ``of_touch`` columns. A non-direct day is
    its own touch. ``own`` lists additional columns to keep from the current row.
    """
    is_direct = col("session_source") == DIRECT_SOURCE
    touch = when(
        ~is_direct, struct(_START_COLUMN, "session_source", "session_medium", *of_touch)
    )
    columns = dict.fromkeys((*visitor, *SESSION_DAY_KEY, _START_COLUMN, *own))
    days = session_days.select(
        *columns, is_direct.alias("is_direct"), touch.alias("own_touch")
    )

    # Sort direct days last on timestamp ties, so they can be attributed to a non-direct day with the same start.
    order = (
        _START_COLUMN,
        "is_direct",
        *_TOUCH_KEY,
        *(column for column in CLIENT_KEY if column not in visitor),
    )
    days_with_previous = Timelines.cut(days, visitor, order).with_neighbours(
        previous={"earlier_touch": "own_touch"}
    )
    return days_with_previous.withColumn(
        "touch", coalesce("own_touch", "earlier_touch")
    )


def touch_age_micros() -> Column:
    """Return the microseconds between the start of the touch and the start of the session day."""
    return col(_START_COLUMN) - col(f"touch.{_START_COLUMN}")


def apply_lookback_window(
    days_with_touch: DataFrame, lookback_days: Column
) -> DataFrame:
    """Set touches outside the lookback window to null, and add the attributed source and medium."""
    is_recent = touch_age_micros() <= lookback_days.cast("long") * MICROS_PER_DAY
    medium = when(isnull("touch"), DIRECT_MEDIUM).otherwise(col("touch.session_medium"))
    source = coalesce("touch.session_source", lit(DIRECT_SOURCE))
    days_with_recent_touch = days_with_touch.withColumn(
        "touch", when(is_recent, col("touch"))
    )
    return days_with_recent_touch.withColumns(
        {"last_non_direct_source": source, "last_non_direct_medium": medium}
    )


def _with_touch_columns(days_with_touch: DataFrame) -> DataFrame:
    return days_with_touch.withColumns(
        {
            "touch_session_id": col("touch.session_id"),
            "touch_date": col("touch.session_partition_date"),
            "last_non_direct_campaign": col("touch.session_campaign"),
        }
    )
