"""Attribution jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.attribution import comparisons, journeys, last_touch
from clickweave.attribution.markov import compute_removal_effects
from clickweave.attribution.multi_touch import compute_multi_touch_attribution
from clickweave.clients.identity import stitch_identities
from clickweave.events.staging import read_events
from clickweave.operators.timelines import Timelines
from clickweave.sessions.channels import Channels
from clickweave.sessions.tables import summarize_session_days
from clickweave.settings import DEFAULTS, Settings
from clickweave.sources.scratch import output_path
from clickweave.sources.tables import write_table


def last_non_direct_daily(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the client's last non-direct touch within the lookback window for each session day."""
    session_days = summarize_session_days(
        read_events(spark, data_dir, settings), settings, facts=False
    )
    touches = last_touch.attribute_last_non_direct(session_days, settings.lookback_days)
    return write_table(
        touches,
        output_path(spark, output_dir, "last_non_direct_daily"),
        ["session_partition_date"],
    )


def lookback_window_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare last non-direct attribution by source across lookback windows of 7, 30 and 90 days."""
    return comparisons.compare_lookbacks(
        summarize_session_days(read_events(spark, data_dir, settings), settings)
    )


def days_to_purchase(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the days from last non-direct touch to purchase by medium, to help choose a lookback window."""
    return comparisons.compute_conversion_lag(
        summarize_session_days(read_events(spark, data_dir, settings), settings)
    )


def cross_device_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute purchases to their last non-direct source across all of a person's devices."""
    events = read_events(spark, data_dir, settings)
    session_days = summarize_session_days(events, settings)
    return comparisons.compute_cross_device_attribution(
        session_days, stitch_identities(events), settings.lookback_days
    )


def conversion_paths(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the channel paths that clients follow and how often each ends in a purchase."""
    return journeys.conversion_paths(_read_timelines(spark, data_dir, settings))


def multi_touch_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute purchases and revenue to channels by first touch, last touch, linear, position and time decay models."""
    return compute_multi_touch_attribution(
        journeys.journey_visits(_read_timelines(spark, data_dir, settings)),
        settings.lookback_days,
    )


def markov_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute conversions by removal effect: the drop in conversion probability when a channel is removed."""
    return compute_removal_effects(
        journeys.journey_visits(_read_timelines(spark, data_dir, settings))
    )


def _read_timelines(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Timelines:
    return journeys.build_visit_timelines(
        read_events(spark, data_dir, settings), Channels.read(spark, data_dir, settings)
    )
