"""Session fact and dimension tables.

Both are projections of a single aggregate per grain, so downstream models do not need to join them. Spark prunes
any measures that a projection does not use.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from clickweave.functions.columns import named
from clickweave.keys import SESSION_KEY, SESSION_DAY_KEY
from clickweave.operators.summaries import Measure, first_event
from clickweave.sessions import measures
from clickweave.sessions.channels import Channels
from clickweave.settings import DEFAULTS, Settings
from clickweave.sources.keyed_table import KeyedTable

START_COLUMNS = ("session_number", "session_start_date", "session_start_timestamp")
_TRAFFIC_COLUMNS = ("session_source", "session_medium", "session_campaign")
_DEVICE_GEO_COLUMNS = ("device_category", "device_browser", "geo_country", "geo_city")
_CAMPAIGN_TAGS = ("campaign", "content", "term")


class Summaries(NamedTuple):
    """The same measures aggregated at session grain and session-day grain."""

    sessions: DataFrame
    days: DataFrame


def summarize_sessions(
    events: DataFrame,
    settings: Settings = DEFAULTS,
    facts: bool = True,
    has_repeats: bool = True,
) -> DataFrame:
    """Aggregate all measures for the session tables by session. ``facts=False`` avoids a shuffle."""
    selected_measures = [
        *attribute_measures(settings),
        *(fact_measures(settings) if facts else ()),
    ]
    return measures.aggregate_by_session(
        events, *selected_measures, has_repeats=has_repeats
    )


def summarize_session_days(
    events: DataFrame,
    settings: Settings = DEFAULTS,
    facts: bool = True,
    has_repeats: bool = True,
) -> DataFrame:
    """Aggregate all measures for the daily tables by session day. ``facts=False`` avoids a shuffle."""
    selected_measures = [
        *attribute_measures(settings),
        *(fact_measures(settings) if facts else ()),
    ]
    return measures.aggregate_by_session_day(
        events, *selected_measures, has_repeats=has_repeats
    )


def summarize_sessions_and_days(
    events: DataFrame,
    settings: Settings = DEFAULTS,
    has_repeats: bool = True,
    devices: bool = True,
) -> Summaries:
    """Aggregate both grains in one pass. The result is materialized, so omit device and geo columns unless needed."""
    all_measures = [*attribute_measures(settings, devices), *fact_measures(settings)]
    return Summaries(
        *measures.aggregate_by_session_and_day(
            events, *all_measures, has_repeats=has_repeats
        )
    )


def attribute_measures(settings: Settings, devices: bool = True) -> list[Measure]:
    """Return the measures for the session dimension tables."""
    return [
        *measures.start(),
        measures.day_start(),
        measures.opening("landing_page"),
        *([measures.opening(*_DEVICE_GEO_COLUMNS)] if devices else ()),
        measures.traffic_source("campaign"),
        measures.landing_location(),
        measures.first_location(),
        *measures.latest_values(settings.derived_session_properties),
    ]


def fact_measures(settings: Settings) -> list[Measure]:
    """Return the measures for the session fact tables. Purchases are always counted because attribution needs them."""
    event_names = list(dict.fromkeys(("purchase", *settings.conversion_events)))
    return [
        measures.page_views(),
        *measures.conversions(event_names),
        measures.event_value(),
    ]


def fact_columns(settings: Settings) -> list[str]:
    """Return the session fact columns that are not in the dimension table."""
    return [
        "count_pageviews",
        *(f"{name}_count" for name in settings.conversion_events),
        "sum_event_value_in_usd",
    ]


def attribute_columns(settings: Settings) -> list[str]:
    """Return the session dimension columns that are not in the fact table."""
    return [
        "landing_page",
        *_TRAFFIC_COLUMNS,
        *_DEVICE_GEO_COLUMNS,
        *_property_columns(settings),
    ]


def session_facts(sessions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Select start time, page views, conversions and event value from session aggregates."""
    return sessions.select(
        *SESSION_KEY, *START_COLUMNS, *map(named, fact_columns(settings))
    )


def session_dim(sessions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Select landing page, traffic source, device, geo and derived properties from session aggregates."""
    return sessions.select(
        *SESSION_KEY, *START_COLUMNS, *map(named, attribute_columns(settings))
    )


def session_facts_daily(session_days: DataFrame) -> DataFrame:
    """Select page views, purchases and event value from session-day aggregates."""
    event_value = col("sum_event_value_in_usd").alias(
        "session_partition_sum_event_value_in_usd"
    )
    return _select_daily_columns(
        session_days, "count_pageviews", "purchase_count", event_value
    )


def session_dim_daily(
    session_days: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select landing page, traffic source, device, geo and derived properties from session-day aggregates."""
    landing_page = col("first_page_location").alias("landing_page_location")
    properties = map(named, _property_columns(settings))
    return _select_daily_columns(
        session_days,
        landing_page,
        *_TRAFFIC_COLUMNS,
        "device_category",
        "geo_country",
        *properties,
    )


def first_interactions(events: DataFrame) -> DataFrame:
    """Return the first user interaction of each session, omitting sessions that have none."""
    columns = (
        "event_id",
        "event_name",
        "event_date",
        "event_timestamp",
        "page_location",
    )
    return measures.aggregate_by_session(
        events.filter(measures.is_interaction()),
        first_event(dict(zip(columns, columns))),
    )


def traffic_sources(events: DataFrame, channels: Channels) -> DataFrame:
    """Return each session's first source, medium, campaign, content and term, along with its channel."""
    sessions = measures.aggregate_by_session(
        events, measures.traffic_source(*_CAMPAIGN_TAGS)
    )
    return channels.assign(sessions).drop("source_category")


def traffic_sources_daily(events: DataFrame, channels: Channels) -> DataFrame:
    """Return ``traffic_sources`` at session-day grain, with each day's earliest timestamp."""
    days = measures.aggregate_by_session_day(
        events, measures.day_start(), measures.traffic_source(*_CAMPAIGN_TAGS)
    )
    return channels.assign(days).drop("source_category")


def conversions_daily(
    events: DataFrame, settings: Settings = DEFAULTS, has_repeats: bool = True
) -> DataFrame:
    """Count each conversion event per session day as ``<event>_count``."""
    return measures.aggregate_by_session_day(
        events,
        *measures.conversions(settings.conversion_events),
        has_repeats=has_repeats,
    )


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table that is upserted by session key.

    Trackers derive the session ID from the start time in seconds, so a batch touches only a few partitions.
    Other ID schemes produce the same rows but partition less efficiently.
    """
    return KeyedTable(spark, path, SESSION_KEY, part=floor(col("session_id") / 86_400))


def _select_daily_columns(session_days: DataFrame, *columns: Column | str) -> DataFrame:
    return session_days.select(
        *SESSION_DAY_KEY, "session_partition_timestamp", *columns
    )


def _property_columns(settings: Settings) -> list[str]:
    return [spec.column for spec in settings.derived_session_properties]
