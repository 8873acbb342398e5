"""Jobs that load, refresh and build stored tables. Rerun them on the same output folder to keep it up to date."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from clickweave import presets
from clickweave.ads.reports import union_reports, get_report_input_tables
from clickweave.events.jobs import staged_events
from clickweave.events.staging import MAIN_COLUMNS, filter_from_start_date, read_events
from clickweave.functions.columns import named
from clickweave.keys import CLIENT_KEY
from clickweave.operators.lookups import null_safe_join
from clickweave.plans import (
    backfill,
    control_totals,
    daily_tables,
    erasure,
    event_loads,
)
from clickweave.plans.build import MartBuild
from clickweave.plans.paid_reports import PaidReportRefresh
from clickweave.plans.session_merge import merge_export_batches
from clickweave.plans.stored_models import build_model
from clickweave.sessions.channels import Channels
from clickweave.settings import DEFAULTS, Settings, SettingsError
from clickweave.sources.category_file import read_category_file
from clickweave.sources.inputs import read_input
from clickweave.sources.properties import read_properties
from clickweave.sources.scratch import output_folder, output_path
from clickweave.sources.tables import write_table


def marts_full_build(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = presets.MAPPED_NAMES,
    output_dir: str | None = None,
) -> DataFrame:
    """Build all tables from the raw export through the three marts, skipping those that are up to date.

    Returns the row count of each stored table.
    """
    return control_totals.row_counts(
        MartBuild(spark, settings, data_dir, output_folder(spark, output_dir)).run()
    )


def build_stored_models(
    spark: SparkSession, data_dir: str, settings: Settings = presets.STORED_MODELS
) -> DataFrame:
    """Build the configured ``models`` from tables already stored in the input folder, and write them there."""
    if not settings.models:
        raise SettingsError("this job needs models")
    return control_totals.row_counts(
        {name: build_model(spark, data_dir, name, settings) for name in settings.models}
    )


def models_from_staged_events(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = presets.WITHOUT_CLICK_IDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the staged events without click ids, then build the session and client models from stored tables only.

    Returns the session mart with the first and last page of each session's client.
    """
    folder = output_folder(spark, output_dir)
    staged_events(spark, data_dir, settings, folder)
    models = {
        name: build_model(spark, folder, name, settings)
        for name in presets.STORED_MODELS.models
    }
    client_pages = models["client_dim"].select(
        *CLIENT_KEY, "first_page_location", "last_page_location"
    )
    return null_safe_join(models["sessions_mart"], client_pages, CLIENT_KEY)


def load_event_shards(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Load all daily ``events_YYYYMMDD`` shards on or after the start date into one event table.

    Returns daily control totals for reconciliation with the export.
    """
    return refresh_event_shards(
        spark, data_dir, dataclasses.replace(settings, full_refresh=True), output_dir
    )


def refresh_event_shards(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the daily shards. If the event table exists, load only recent and missed days."""
    path = output_path(spark, output_dir, "web_events.parquet")
    return control_totals.day_counts(
        event_loads.refresh_from_shards(spark, data_dir, path, settings)
    )


def combine_properties(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Combine the ``property_<id>`` exports into one event table, or refresh its recent partitions."""
    exports = filter_from_start_date(
        read_properties(spark, data_dir, settings.required_property_ids()), settings
    )
    path = output_path(spark, output_dir, "web_events.parquet")
    return control_totals.property_day_counts(
        event_loads.refresh_combined_export(exports, path, settings)
    )


def load_property_shards(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Load ``property_<id>/events_YYYYMMDD`` shards into one event table, or refresh each property incrementally."""
    settings.required_property_ids()
    path = output_path(spark, output_dir, "web_events.parquet")
    return control_totals.property_day_loads(
        event_loads.refresh_from_property_shards(spark, data_dir, path, settings)
    )


def load_source_categories(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    category_file: str | None = None,
) -> DataFrame:
    """Store ``source_categories.csv`` as the lookup table, and show which of the events' sources it covers."""
    categories = read_category_file(
        spark, category_file or f"{data_dir}/source_categories.csv"
    )
    stored_categories = write_table(
        categories, output_path(spark, output_dir, "source_categories.parquet")
    )
    return control_totals.category_coverage(
        read_events(spark, data_dir, settings), stored_categories
    )


def refresh_events(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the event table or, if it exists, reprocess only its recent partitions."""
    path = output_path(spark, output_dir, "events")
    return event_loads.refresh_events(
        _read_raw_events(spark, data_dir, settings), path, settings
    )


def refresh_staged_tables(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh the staged events, daily traffic sources and daily conversions together."""
    raw_events = _read_raw_events(spark, data_dir, settings)
    channels = Channels.read(spark, data_dir, settings)
    return daily_tables.refresh_staged_tables(
        raw_events, channels, output_folder(spark, output_dir), settings
    )


def backfill_staged_events(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a resumable backfill of partitions that are missing or were staged with different parameters.

    Returns the main columns and default parameters of the stored events.
    """
    path = output_path(spark, output_dir, "staged_events")
    stored_events = backfill.backfill_staged_events(
        read_input(spark, data_dir, "web_events"), path, settings
    )
    columns = dict.fromkeys(
        (*MAIN_COLUMNS, *(spec.column for spec in settings.default_parameters))
    )
    return stored_events.select(*map(named, columns))


def refresh_session_days(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build or incrementally refresh the daily session facts and dimension, and return them joined."""
    events = read_events(spark, data_dir, settings)
    return daily_tables.refresh_session_days(
        events, output_folder(spark, output_dir), settings
    )


def refresh_last_non_direct(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build or incrementally refresh last non-direct attribution, always using the full lookback window."""
    events = read_events(spark, data_dir, settings)
    return daily_tables.refresh_last_non_direct(
        events, output_folder(spark, output_dir), settings
    )


def refresh_campaign_attribution(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the nightly incremental refresh of the daily session tables and the purchases by day and campaign."""
    events = read_events(spark, data_dir, settings)
    return daily_tables.refresh_campaign_attribution(
        events, output_folder(spark, output_dir), settings
    )


def refresh_paid_reports(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = presets.MAPPED_NAMES,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh both paid reports to match a full rebuild, rewriting only days affected by new cost, events or names."""
    inputs = {
        table: read_input(spark, data_dir, table)
        for table in get_report_input_tables(settings)
    }
    return union_reports(
        PaidReportRefresh(inputs, output_folder(spark, output_dir), settings).run()
    )


def merge_session_facts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge unprocessed export batches into the session facts."""
    path = output_path(spark, output_dir, "merged_session_facts")
    return merge_export_batches(read_events(spark, data_dir, settings), path, settings)


def erase_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Erase the members in ``erasure_requests`` from the event, session day and client tables in the output folder.

    Returns the remaining clients with their event, session day and page view counts.
    """
    if output_dir is None:
        raise SettingsError("this job needs the output folder that holds the tables")
    erasure.erase_members(read_input(spark, data_dir, "erasure_requests"), output_dir)
    return control_totals.client_counts(spark, output_dir)


def _read_raw_events(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return filter_from_start_date(read_input(spark, data_dir, "web_events"), settings)
