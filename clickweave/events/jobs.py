"""Event-level jobs."""

from __future__ import annotations

import dataclasses
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from clickweave import presets
from clickweave.events import flat_tables, quality, staging
from clickweave.events.staging import read_events
from clickweave.operators.repeats import distinct_events
from clickweave.settings import DEFAULTS, Settings, SettingsError
from clickweave.sources.inputs import read_input
from clickweave.sources.scratch import output_path
from clickweave.sources.tables import write_table


def staged_events(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write deduplicated, flattened events with client, session and session-day keys.

    The written table keeps the nested columns so that every model can be built from it. Only flat columns are returned.
    """
    staged = staging.stage_events(read_input(spark, data_dir, "web_events"), settings)
    written_table = write_table(
        staged,
        output_path(spark, output_dir, "staged_events"),
        ["event_date"],
        arranged=True,
    )
    return written_table.select(*staging.FLAT_COLUMNS)


def url_parameter_exclusion(
    spark: SparkSession, data_dir: str, settings: Settings = presets.WITHOUT_CLICK_IDS
) -> DataFrame:
    """Strip click IDs, which make every URL unique, from page and referrer URLs. The originals are also returned."""
    events = read_events(
        spark, data_dir, dataclasses.replace(settings, excluded_url_parameters=())
    )
    cleaned = staging.with_clean_urls(
        distinct_events(events, *staging.URL_COLUMNS), settings.excluded_url_parameters
    )
    return cleaned.select(
        "event_id",
        *(name for url in staging.URL_COLUMNS for name in (f"original_{url}", url)),
    )


def url_parameter_extraction(
    spark: SparkSession, data_dir: str, settings: Settings = presets.CLICK_ID_COLUMNS
) -> DataFrame:
    """Extract click IDs and the paid keyword from each event's URL as join keys for ad data."""
    raw_url_settings = dataclasses.replace(
        settings, event_url_parameters=(), excluded_url_parameters=()
    )
    urls = distinct_events(
        read_events(spark, data_dir, raw_url_settings), "event_date", "page_location"
    )
    return staging.with_url_parameters(
        urls, settings.event_url_parameters, settings.anchored_url_parameters
    )


def query_string_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every query parameter and its value from each event's page URL."""
    return flat_tables.explode_query_parameters(read_events(spark, data_dir, settings))


def page_view_events(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = presets.PAGE_VIEW_PARAMETERS,
) -> DataFrame:
    """Return page views with their custom parameters as typed columns."""
    return flat_tables.page_views(read_events(spark, data_dir, settings), settings)


def purchase_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return purchases with their transaction ID, amounts and item counts."""
    return flat_tables.purchases(read_events(spark, data_dir, settings), settings)


def custom_event_table(
    spark: SparkSession, data_dir: str, settings: Settings = presets.SIZE_GUIDE_EVENT
) -> DataFrame:
    """Build the flat table for a custom event, with its default and event-specific parameters."""
    if settings.custom_event is None:
        raise SettingsError("this job needs custom_event")
    events = read_events(spark, data_dir, settings)
    return flat_tables.build_event_table(
        events, settings.custom_event, settings, before=["page_location"]
    )


def recommended_event_tables(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = presets.RECOMMENDED_EVENTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write an ``event_<name>`` table per listed event, with only that event's parameters, and return their union."""
    if not settings.listed_events:
        raise SettingsError("this job needs listed_events")
    tables = flat_tables.build_event_tables(
        read_events(spark, data_dir, settings), settings.listed_events, settings
    )
    written_tables = [
        write_table(
            table, output_path(spark, output_dir, f"event_{quote(name, safe='')}")
        )
        for name, table in tables.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), written_tables
    )


def automatic_event_tables(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = presets.AUTOMATIC_EVENTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a flat table for each automatically collected event, such as session start."""
    return recommended_event_tables(spark, data_dir, settings, output_dir)


def export_lateness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report export delay in days per property, to help size the incremental refresh lookback window."""
    return quality.compute_export_lateness(read_events(spark, data_dir, settings))


def event_quality_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write data quality issue counts per property and day, and quarantine events without a session."""
    events = read_events(spark, data_dir, settings)
    report = quality.build_quality_report(events, settings.required_incremental_days())
    write_table(
        quality.quarantined_events(events),
        output_path(spark, output_dir, "quarantined_events"),
    )
    return write_table(report, output_path(spark, output_dir, "event_quality_report"))


def event_parameter_inventory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each event's parameters and user properties with their types, to help configure custom parameters."""
    return quality.build_parameter_inventory(
        staging.filter_from_start_date(
            read_input(spark, data_dir, "web_events"), settings
        )
    )
