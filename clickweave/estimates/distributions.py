"""Approximate statistics for long-tailed data: session length quantiles and heavy-hitter URLs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
)

from clickweave.functions.columns import is_event
from clickweave.operators.repeats import distinct_events
from clickweave.operators.summaries import max_value, min_value
from clickweave.sessions import measures

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_session_length_quantiles(
    events: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate session length quantiles in microseconds per site and device category, without interpolation."""
    time_bounds = min_value("first", "event_timestamp"), max_value(
        "last", "event_timestamp"
    )
    sessions = measures.aggregate_by_session(
        events, *time_bounds, measures.opening("device_category")
    )
    length = col("last") - col("first")
    quantiles = percentile_approx(
        length, list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return sessions.groupBy("stream_id", "device_category").agg(
        count("*").alias("sessions"),
        F.max(length).alias("max_length"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def estimate_frequent_urls(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every URL with at least ``min_share`` of its site's views, and none with less than half that share.

    As a share of all views, a frequent-items sketch overcounts by at most 3.5 divided by the number of tracked items.
    The sketch is sized to keep this error below ``min_share / 5``, and the threshold is midway between the two bounds.
    """
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    page_views = events.filter(is_event("page_view")).dropna(subset=["page_location"])
    top_urls = call_function(
        "approx_top_k", col("page_location"), lit(k), lit(max_items_tracked)
    )
    return (
        distinct_events(page_views, "stream_id", "page_location")
        .groupBy("stream_id")
        .agg(count("*").alias("stream_views"), top_urls.alias("top"))
        .select("*", inline("top").alias("page_location", "approx_views"))
        .filter(col("approx_views") >= 0.75 * min_share * col("stream_views"))
        .select("stream_id", "page_location", "stream_views", "approx_views")
    )
