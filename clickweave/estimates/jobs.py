"""Approximate aggregation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.estimates import audiences, distributions
from clickweave.events.staging import read_events
from clickweave.sessions.channels import Channels
from clickweave.settings import DEFAULTS, Settings
from clickweave.sources.scratch import output_path
from clickweave.sources.tables import write_table


def approx_campaign_reach(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct clients per campaign, weekly and overall, and write the sketches for later merging."""
    sketches = audiences.build_reach_sketches(
        read_events(spark, data_dir, settings), settings
    )
    sketches = write_table(
        sketches, output_path(spark, output_dir, "campaign_reach_sketches")
    )
    return write_table(
        audiences.reach(sketches),
        output_path(spark, output_dir, "approx_campaign_reach"),
    )


def approx_channel_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of clients shared by each pair of marketing channels."""
    return audiences.estimate_channel_overlap(
        read_events(spark, data_dir, settings), Channels.read(spark, data_dir, settings)
    )


def approx_session_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate p50, p90 and p99 session length by site and device category."""
    return distributions.estimate_session_length_quantiles(
        read_events(spark, data_dir, settings)
    )


def approx_frequent_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each site's most viewed URLs, despite the high URL cardinality caused by click IDs."""
    return distributions.estimate_frequent_urls(read_events(spark, data_dir, settings))
