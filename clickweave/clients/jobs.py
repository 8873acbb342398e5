"""Client dimension, activity and identity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave import presets
from clickweave.clients import activity, dimensions
from clickweave.clients.identity import stitch_identities
from clickweave.events.staging import read_events
from clickweave.sessions.channels import Channels
from clickweave.settings import DEFAULTS, Settings
from clickweave.sources.scratch import output_path
from clickweave.sources.tables import write_table


def client_dim(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the client dimension: first and last seen times, first and last pages, and session and purchase counts."""
    clients = dimensions.client_dim(read_events(spark, data_dir, settings))
    return write_table(clients, output_path(spark, output_dir, "client_dim"))


def user_dim(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = presets.CLIENT_PROPERTIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the report-ready user dimension: one row per client with its user properties and derived properties."""
    users = dimensions.user_dim(read_events(spark, data_dir, settings), settings)
    return write_table(users, output_path(spark, output_dir, "user_dim"))


def user_properties_latest(
    spark: SparkSession, data_dir: str, settings: Settings = presets.CLIENT_PROPERTIES
) -> DataFrame:
    """Return the latest values of the configured user properties for each client that has at least one."""
    events = read_events(spark, data_dir, settings).filter(
        dimensions.has_any_property(settings.user_properties)
    )
    return dimensions.get_latest_properties(events, settings.user_properties)


def derived_user_properties(
    spark: SparkSession, data_dir: str, settings: Settings = presets.CLIENT_PROPERTIES
) -> DataFrame:
    """Derive client properties from the latest values of the configured event parameters."""
    return dimensions.get_latest_properties(
        read_events(spark, data_dir, settings), settings.derived_user_properties
    )


def retention_cohorts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute weekly client retention by the week and channel of each client's first session."""
    return activity.build_retention_cohorts(
        read_events(spark, data_dir, settings), Channels.read(spark, data_dir, settings)
    )


def active_clients_rolling(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active client counts per site and day."""
    return activity.count_rolling_active_clients(read_events(spark, data_dir, settings))


def identity_stitching(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group clients into persons or households by shared user IDs, for cross-device attribution."""
    return stitch_identities(read_events(spark, data_dir, settings))
