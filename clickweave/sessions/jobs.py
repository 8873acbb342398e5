"""Session-level and daily session jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave import presets
from clickweave.ads.names import AdNames
from clickweave.events.staging import read_events
from clickweave.keys import SESSION_KEY
from clickweave.sessions import acquisition, engagement, measures, tables
from clickweave.sessions.channels import Channels
from clickweave.sessions.mart import session_mart
from clickweave.settings import DEFAULTS, Settings
from clickweave.sources.scratch import output_path
from clickweave.sources.tables import write_table

_PARTITION_COLUMNS = ["session_partition_date"]


def session_facts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the session fact table: start time, page views, conversions and event value across all days."""
    sessions = tables.summarize_sessions(
        read_events(spark, data_dir, settings), settings
    )
    return write_table(
        tables.session_facts(sessions, settings),
        output_path(spark, output_dir, "session_facts"),
    )


def session_dim(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the session dimension table: landing page, traffic source, device and geo attributes."""
    sessions = tables.summarize_sessions(
        read_events(spark, data_dir, settings), settings, facts=False
    )
    return write_table(
        tables.session_dim(sessions, settings),
        output_path(spark, output_dir, "session_dim"),
    )


def session_facts_daily(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write page views, purchases and event value for each day on which a session has events."""
    session_days = tables.summarize_session_days(
        read_events(spark, data_dir, settings), settings
    )
    path = output_path(spark, output_dir, "session_facts_daily")
    return write_table(
        tables.session_facts_daily(session_days), path, _PARTITION_COLUMNS
    )


def session_dim_daily(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the daily session dimension table, using each day's first non-null URL as the landing page."""
    session_days = tables.summarize_session_days(
        read_events(spark, data_dir, settings), settings, facts=False
    )
    path = output_path(spark, output_dir, "session_dim_daily")
    return write_table(
        tables.session_dim_daily(session_days, settings), path, _PARTITION_COLUMNS
    )


def session_conversions_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count conversions per session day, with one ``<event>_count`` column per conversion event."""
    return tables.conversions_daily(read_events(spark, data_dir, settings), settings)


def session_first_event(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first user interaction of each session, excluding automatic session-start events."""
    return tables.first_interactions(read_events(spark, data_dir, settings))


def derived_session_properties(
    spark: SparkSession, data_dir: str, settings: Settings = presets.SESSION_PROPERTIES
) -> DataFrame:
    """Return the latest non-null value of each configured event parameter and user property per session."""
    events = read_events(spark, data_dir, settings)
    return measures.aggregate_by_session(
        events, *measures.latest_values(settings.derived_session_properties)
    )


def channel_grouping(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the channel and event count of each observed source/medium pair, for auditing the channel rules."""
    event_counts = acquisition.events_per_source(
        read_events(spark, data_dir, settings), "medium"
    )
    classified = Channels.read(spark, data_dir, settings).assign(
        event_counts, "source", "medium"
    )
    return classified.select("source", "medium", "source_category", "channel", "events")


def channel_pattern_rules(
    spark: SparkSession, data_dir: str, settings: Settings = presets.CHANNEL_PATTERNS
) -> DataFrame:
    """Map source/medium pairs to channels using case-insensitive rules with patterns, alternatives and exclusions."""
    return channel_grouping(spark, data_dir, settings)


def session_traffic_sources(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each session's first source, medium, campaign, content and term, along with its channel."""
    return tables.traffic_sources(
        read_events(spark, data_dir, settings), Channels.read(spark, data_dir, settings)
    )


def session_traffic_sources_daily(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the first traffic source and the channel of each session day."""
    events = read_events(spark, data_dir, settings)
    sources = tables.traffic_sources_daily(
        events, Channels.read(spark, data_dir, settings)
    )
    return write_table(
        sources,
        output_path(spark, output_dir, "session_traffic_sources_daily"),
        _PARTITION_COLUMNS,
    )


def sessions_mart(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the session mart: metrics, attributes, the decoded source and ad IDs from the landing URL."""
    mart = _mart(spark, data_dir, settings, with_names=settings.maps_names)
    table_name = "sessions_mart_mapped" if settings.maps_names else "sessions_mart"
    return write_table(
        mart, output_path(spark, output_dir, table_name), ["session_start_date"]
    )


def sessions_mart_mapped(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = presets.MAPPED_NAMES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the session mart with campaign, ad group and ad names. IDs with multiple names duplicate session rows."""
    return sessions_mart(spark, data_dir, settings, output_dir)


def sessions_mart_plain(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = presets.UNTAGGED_SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the session mart for a site without ad tagging, counting purchases as conversions."""
    return sessions_mart(spark, data_dir, settings, output_dir)


def sessions_latest_names(
    spark: SparkSession, data_dir: str, settings: Settings = presets.LATEST_NAMES
) -> DataFrame:
    """Return one row per session with the latest campaign, ad group and ad names."""
    return _mart(
        spark, data_dir, settings.with_purchases_and_ad_ids(), with_names=True
    ).select(
        *SESSION_KEY,
        "session_start_date",
        "session_utm_id",
        "session_ad_group_id",
        "session_ad_id",
        "session_campaign",
        "session_ad_group",
        "session_ad_name",
        "purchase_count",
        "sum_event_value_in_usd",
    )


def landing_host_exclusion(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = presets.WITHOUT_INTERNAL_HOSTS,
) -> DataFrame:
    """Return each session's landing host and whether it passes the excluded-hosts filter for paid reports."""
    return acquisition.landing_hosts(
        _mart(spark, data_dir, settings), settings.excluded_hosts
    )


def landing_page_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report bounces, purchases and revenue per landing page, split into ad-tagged and other traffic."""
    return acquisition.landing_page_performance(
        _mart(spark, data_dir, settings.with_purchases_and_ad_ids())
    )


def channel_performance_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report daily acquisition: sessions, new sessions, clients, purchases and revenue by site and channel."""
    events = read_events(spark, data_dir, settings)
    return acquisition.channel_performance(
        events, Channels.read(spark, data_dir, settings)
    )


def session_engagement_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report engaged sessions and engagement time by day, site and device category."""
    return engagement.daily_engagement(read_events(spark, data_dir, settings), settings)


def site_search_terms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report search terms by site and how often their sessions result in a purchase."""
    return engagement.search_terms(read_events(spark, data_dir, settings))


def _mart(
    spark: SparkSession, data_dir: str, settings: Settings, with_names: bool = False
) -> DataFrame:
    sessions = tables.summarize_sessions(
        read_events(spark, data_dir, settings), settings
    )
    return session_mart(
        sessions,
        settings,
        AdNames.read(spark, data_dir, settings) if with_names else None,
    )
