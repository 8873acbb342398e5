"""Sensitivity of last non-direct attribution to the lookback window and to identity stitching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from clickweave.attribution.last_touch import (
    SALES_COLUMNS,
    touch_age_micros,
    with_latest_touch,
    apply_lookback_window,
)
from clickweave.functions.measures import total
from clickweave.functions.times import MICROS_PER_DAY
from clickweave.functions.traffic import DIRECT_SOURCE
from clickweave.keys import CLIENT_KEY
from clickweave.operators.lookups import null_safe_join

_ATTRIBUTION_COLUMNS = ("last_non_direct_source", "last_non_direct_medium")


def compare_lookbacks(
    session_days: DataFrame, lookbacks: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Compare attribution by source and medium across lookback windows. The latest touch is computed only once."""
    days_with_touch = with_latest_touch(session_days, own=SALES_COLUMNS).withColumn(
        "lookback_days", explode(lit(list(lookbacks)))
    )
    is_inherited = col("is_direct") & isnotnull("touch")
    return (
        apply_lookback_window(days_with_touch, col("lookback_days"))
        .groupBy("lookback_days", *_ATTRIBUTION_COLUMNS)
        .agg(
            count("*").alias("session_days"),
            count_if(is_inherited).alias("inherited_days"),
            *_sales_aggregates(),
        )
    )


def compute_conversion_lag(session_days: DataFrame) -> DataFrame:
    """Aggregate purchases by latest-touch medium and lag in whole days, with the cumulative share per medium."""
    purchases = _filter_purchasing_sessions(
        with_latest_touch(
            _filter_touches_and_purchases(session_days), own=SALES_COLUMNS
        )
    )
    lag_days = (
        (touch_age_micros() / MICROS_PER_DAY).cast("int").alias("days_after_touch")
    )
    attributed = purchases.filter(isnotnull("touch"))
    totals_by_lag = attributed.groupBy(
        col("touch.session_medium").alias("medium"), lag_days
    ).agg(*_sales_aggregates())

    # After aggregation there is one row per medium and lag day, so window partition size is bounded by the date range.
    window = Window.partitionBy("medium")
    purchase_sum = F.sum("purchases")
    return totals_by_lag.withColumn(
        "share_by_then",
        purchase_sum.over(window.orderBy("days_after_touch"))
        / purchase_sum.over(window),
    )


def compute_cross_device_attribution(
    session_days: DataFrame, identities: DataFrame, lookback_days: int
) -> DataFrame:
    """Attribute purchases to source and medium using touches from every client of a stitched identity."""
    identity_map = identities.select(*CLIENT_KEY, "group_user_id").dropna()
    person_key = when(isnull("group_user_id"), array(*CLIENT_KEY)).otherwise(
        array("group_user_id")
    )
    stitched_days = null_safe_join(
        _filter_touches_and_purchases(session_days), identity_map, CLIENT_KEY
    ).withColumn("person", person_key)
    purchases = _filter_purchasing_sessions(
        with_latest_touch(
            stitched_days, of_touch=CLIENT_KEY, own=SALES_COLUMNS, visitor=["person"]
        )
    )

    is_cross_device = struct(*(f"touch.{column}" for column in CLIENT_KEY)) != struct(
        *CLIENT_KEY
    )
    cross_device_purchases = total(
        when(isnotnull("touch") & is_cross_device, col("purchase_count"))
    )
    attributed = apply_lookback_window(purchases, lit(lookback_days))
    return attributed.groupBy(*_ATTRIBUTION_COLUMNS).agg(
        *_sales_aggregates(), cross_device_purchases.alias("cross_device_purchases")
    )


def _filter_touches_and_purchases(session_days: DataFrame) -> DataFrame:
    return session_days.filter(
        (col("session_source") != DIRECT_SOURCE) | (col("purchase_count") > 0)
    )


def _filter_purchasing_sessions(session_days: DataFrame) -> DataFrame:
    return session_days.filter(col("purchase_count") > 0)


def _sales_aggregates() -> list[Column]:
    return [
        F.sum("purchase_count").alias("purchases"),
        total("sum_event_value_in_usd").alias("revenue"),
    ]
