"""The page fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, when

from clickweave.functions.columns import is_event
from clickweave.functions.parameters import parameter
from clickweave.functions.times import utc_hour
from clickweave.keys import CLIENT_KEY
from clickweave.operators.repeats import distinct_events


def is_entrance() -> Column:
    """Return whether the tracker flagged a page view as the first of its session."""
    return parameter("entrances", "int_value") == 1


def page_facts(
    events: DataFrame, conversion_events: Sequence[str] = ("purchase",)
) -> DataFrame:
    """Count views, distinct viewing clients, entrances and each conversion event by URL, export date and UTC hour."""
    hits = distinct_events(
        events.filter(is_event("page_view", *conversion_events)),
        *CLIENT_KEY,
        "page_location",
        "event_date",
        "event_name",
        utc_hour(col("event_timestamp")).alias("hour"),
        is_entrance().alias("is_entrance"),
    )
    is_view = is_event("page_view")
    return hits.groupBy("page_location", "event_date", "hour").agg(
        count_if(is_view).alias("page_views"),
        count_distinct("stream_id", when(is_view, col("user_pseudo_id"))).alias(
            "clients"
        ),
        count_if(is_view & col("is_entrance")).alias("entrances"),
        *(
            count_if(is_event(name)).alias(f"{name}_count")
            for name in conversion_events
        ),
    )
