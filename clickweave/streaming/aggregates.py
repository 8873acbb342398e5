"""Event selections and aggregate measures for the streaming tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros

from clickweave.clients.dimensions import has_any_property
from clickweave.events.staging import has_client, has_session
from clickweave.functions.columns import is_event, named
from clickweave.functions.parameters import extract_parameter_value
from clickweave.functions.times import MICROS_PER_HOUR, floor_timestamp
from clickweave.functions.urls import strip_query_and_fragment, query_parameter_or_empty
from clickweave.keys import CLIENT_KEY, SESSION_KEY
from clickweave.operators.lookups import null_safe_join
from clickweave.operators.summaries import (
    Measure,
    count_events,
    max_value,
    last_non_null,
    min_value,
)
from clickweave.pages.facts import is_entrance
from clickweave.sessions import measures
from clickweave.settings import Settings
from clickweave.streaming.runner import Selection

PAGE_HOUR = ("stream_id", "hour_start", "page")
CAMPAIGN_DAY = ("event_date", "campaign_id")

_FLAT_COLUMNS = (
    "event_timestamp",
    "event_name",
    *SESSION_KEY,
    "page_location",
    "source",
    "medium",
    "event_value_in_usd",
)

StreamingAggregation = tuple[Selection, list[Measure]]


def flat_events() -> Selection:
    """Select all events with the most commonly queried columns."""
    return Selection(lit(True), _FLAT_COLUMNS)


def hourly_page_views() -> StreamingAggregation:
    """Define page view and entrance counts per site, page and UTC hour of event time."""
    columns = [
        "stream_id",
        timestamp_micros(
            floor_timestamp(col("event_timestamp"), MICROS_PER_HOUR)
        ).alias("hour_start"),
        strip_query_and_fragment(col("page_location")).alias("page"),
        is_entrance().alias("is_entrance"),
    ]
    counts = [
        count_events("page_views", lit(True)),
        count_events("entrances", col("is_entrance")),
    ]
    return Selection(is_event("page_view"), columns), counts


def live_sessions() -> StreamingAggregation:
    """Define the time range, counts, landing page and traffic source of each session."""
    return Selection(has_session(), _FLAT_COLUMNS), [
        min_value("session_start_timestamp", "event_timestamp"),
        max_value("last_timestamp", "event_timestamp"),
        measures.page_views(),
        *measures.sales(),
        measures.landing_location(),
        measures.traffic_source(),
    ]


def current_user_properties(settings: Settings) -> StreamingAggregation:
    """Define each client's latest user properties. Duplicates cannot affect them, so event IDs need no tracking."""
    specs = settings.user_properties
    columns = [
        *CLIENT_KEY,
        "event_timestamp",
        *(extract_parameter_value(spec).alias(spec.column) for spec in specs),
    ]
    latest_values = [last_non_null(spec.column, named(spec.column)) for spec in specs]
    updated_timestamp = max_value("updated_timestamp", "event_timestamp")
    return Selection(has_client() & has_any_property(specs), columns), [
        *latest_values,
        updated_timestamp,
    ]


def campaign_landings(settings: Settings) -> StreamingAggregation:
    """Define ad landing counts per campaign and day."""
    return Selection(is_landing(settings), [campaign_id(settings)]), [
        count_events("landings", lit(True))
    ]


def with_cost(landings: DataFrame, cost_df: DataFrame) -> DataFrame:
    """Add clicks, spend and cost per landing for each campaign and day."""
    daily_cost = cost_df.groupBy(col("date_day").alias("event_date"), "campaign_id")
    daily_cost = daily_cost.agg(
        F.sum("clicks").alias("clicks"), F.sum("spend").alias("spend")
    )
    return null_safe_join(landings, daily_cost, CAMPAIGN_DAY).withColumn(
        "cost_per_landing", col("spend") / col("landings")
    )


def campaign_id(settings: Settings) -> Column:
    """Extract ``campaign_id`` from the page URL, defaulting to an empty string."""
    utm_id = query_parameter_or_empty(
        col("page_location"), "utm_id", settings.anchored_url_parameters
    )
    return utm_id.alias("campaign_id")


def is_landing(settings: Settings) -> Column:
    """Return whether the event is an ad landing, i.e. a page view with a campaign ID."""
    return is_event("page_view") & (campaign_id(settings) != "")
