"""Acquisition reports on traffic sources, channels and landing pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from clickweave.functions.columns import is_non_empty
from clickweave.functions.measures import total
from clickweave.functions.urls import (
    has_allowed_host,
    host_of,
    strip_query_and_fragment,
)
from clickweave.keys import SESSION_KEY
from clickweave.operators.repeats import distinct_events
from clickweave.sessions import measures
from clickweave.sessions.channels import Channels
from clickweave.sessions.mart import landing_url


def events_per_source(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Count deduplicated events by non-null source and any extra grouping columns."""
    tagged_events = distinct_events(
        events.dropna(subset=["source"]), "source", *extra_columns
    )
    return tagged_events.groupBy("source", *extra_columns).agg(
        count("*").alias("events")
    )


def landing_hosts(mart: DataFrame, excluded_hosts: Sequence[str]) -> DataFrame:
    """Return each session's landing host and whether the paid reports include the session."""
    url = col("landing_page")
    return mart.select(
        *SESSION_KEY,
        url,
        host_of(url).alias("host"),
        has_allowed_host(url, excluded_hosts).alias("kept"),
    )


def channel_performance(events: DataFrame, channels: Channels) -> DataFrame:
    """Aggregate sessions, clients and sales by session start date, site and channel."""
    sessions = measures.aggregate_by_session(
        events,
        *measures.start(),
        measures.traffic_source(),
        measures.page_views(),
        *measures.sales(),
    )
    site_day_key = ("session_start_date", "stream_id")
    report = (
        channels.assign(sessions)
        .groupBy(*site_day_key, "channel")
        .agg(
            count("*").alias("sessions"),
            count_if(col("session_number") == 1).alias("new_sessions"),
            count_distinct("user_pseudo_id").alias("clients"),
            F.sum("count_pageviews").alias("page_views"),
            F.sum("purchase_count").alias("purchases"),
            total("sum_event_value_in_usd").alias("revenue"),
            (count_if(col("purchase_count") > 0) / count("*")).alias("conversion_rate"),
        )
    )
    # A window is safe here: each window partition has only one row per channel.
    return report.withColumn(
        "session_share",
        col("sessions") / F.sum("sessions").over(Window.partitionBy(*site_day_key)),
    )


def landing_page_performance(mart: DataFrame) -> DataFrame:
    """Aggregate bounces and sales by landing page, split by whether the session has a campaign ID."""
    is_bounce = (col("count_pageviews") <= 1) & (col("purchase_count") == 0)
    page_metrics = mart.groupBy(
        strip_query_and_fragment(landing_url()).alias("page"),
        is_non_empty("session_utm_id").alias("tagged"),
    ).agg(
        count("*").alias("sessions"),
        count_if(is_bounce).alias("bounces"),
        F.sum("purchase_count").alias("purchases"),
        total("sum_event_value_in_usd").alias("revenue"),
    )
    session_count = col("sessions")
    return page_metrics.withColumns(
        {
            "bounce_rate": col("bounces") / session_count,
            "revenue_per_session": col("revenue") / session_count,
        }
    )
