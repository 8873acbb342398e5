"""Session engagement and site search reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from clickweave.events.staging import session_events
from clickweave.functions.columns import is_event, is_non_empty
from clickweave.functions.measures import total
from clickweave.functions.ordering import EVENT_ORDER
from clickweave.functions.parameters import parameter
from clickweave.keys import SESSION_KEY
from clickweave.operators.lookups import with_group_totals
from clickweave.operators.summaries import (
    count_events,
    max_value,
    min_value,
    sum_events,
    summarize,
)
from clickweave.sessions import measures
from clickweave.settings import DEFAULTS, Settings


def daily_engagement(
    events: DataFrame, settings: Settings = DEFAULTS, min_seconds: int = 10
) -> DataFrame:
    """Aggregate engaged sessions and engagement time by session start date, site and device category.

    A session is engaged if it has at least ``min_seconds`` of engagement, two page views or one conversion event.
    """
    sessions = measures.aggregate_by_session(
        events,
        *measures.start(),
        measures.opening("device_category"),
        measures.page_views(),
        count_events("conversions", is_event(*settings.conversion_events)),
        sum_events(
            "milliseconds",
            parameter("engagement_time_msec", "int_value").cast("double"),
        ),
    )
    meets_min_time = col("milliseconds") >= min_seconds * 1000
    has_multiple_views = col("count_pageviews") >= 2
    engaged_count = count_if(
        meets_min_time | has_multiple_views | (col("conversions") > 0)
    )
    return sessions.groupBy("session_start_date", "stream_id", "device_category").agg(
        count("*").alias("sessions"),
        engaged_count.alias("engaged_sessions"),
        (engaged_count / count("*")).alias("engagement_rate"),
        (total("milliseconds") / 1000).alias("engagement_seconds"),
    )


def search_terms(events: DataFrame) -> DataFrame:
    """Count searches, sessions and sessions with a subsequent purchase by site and exact search term."""
    sort_key = struct(*EVENT_ORDER)
    search_term = when(is_event("search"), parameter("search_term"))
    session_terms = summarize(
        session_events(events.filter(is_event("search", "purchase"))).withColumn(
            "search_term", search_term
        ),
        [*SESSION_KEY, "search_term"],
        [
            count_events("searches", is_event("search")),
            min_value("first_search", sort_key),
            max_value("purchase", when(is_event("purchase"), sort_key)),
        ],
    )
    return (
        with_group_totals(
            session_terms, SESSION_KEY, F.max("purchase").alias("last_purchase")
        )
        .filter(is_non_empty("search_term"))
        .groupBy("stream_id", "search_term")
        .agg(
            F.sum("searches").alias("searches"),
            count("*").alias("sessions"),
            count_if(col("last_purchase") > col("first_search")).alias(
                "purchasing_sessions"
            ),
        )
    )
