"""Page analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickweave import presets
from clickweave.clients.dimensions import user_dim
from clickweave.events.staging import read_events
from clickweave.functions.columns import is_event, named
from clickweave.keys import CLIENT_KEY
from clickweave.operators.summaries import count_events
from clickweave.pages import facts, navigation
from clickweave.settings import DEFAULTS, Settings
from clickweave.sources.scratch import output_path
from clickweave.sources.tables import write_table


def page_facts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = presets.PURCHASES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the page fact table: views, clients, entrances and conversions by URL, date and hour."""
    pages = facts.page_facts(
        read_events(spark, data_dir, settings), settings.conversion_events
    )
    return write_table(
        pages, output_path(spark, output_dir, "page_facts"), ["event_date"]
    )


def page_user_conversions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = presets.ALL_CONVERSIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the page facts and the user dimension, and return their page view and conversion counts."""
    pages = page_facts(spark, data_dir, settings, output_dir)
    view_count = count_events("page_views", is_event("page_view"))
    users = user_dim(read_events(spark, data_dir, settings), settings, view_count)
    users = write_table(users, output_path(spark, output_dir, "user_dim"))

    counts = [
        "page_views",
        *(named(f"{name}_count") for name in settings.conversion_events),
    ]
    pages = pages.select(
        lit("page").alias("level"), "page_location", "event_date", "hour", *counts
    )
    combined = pages.unionByName(
        users.select(lit("user").alias("level"), *CLIENT_KEY, *counts),
        allowMissingColumns=True,
    )
    return combined.select(
        "level", "page_location", "event_date", "hour", *CLIENT_KEY, *counts
    )


def page_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate page-to-page transitions within sessions, including exits."""
    return navigation.aggregate_transitions(
        navigation.build_page_transitions(read_events(spark, data_dir, settings))
    )


def page_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score pages by their PageRank in the page transition graph."""
    return navigation.rank_pages(
        navigation.build_page_transitions(read_events(spark, data_dir, settings))
    )
