"""Streaming jobs.

Each job processes the new files in the export and returns its table. When restarted with the same output directory,
it resumes from its checkpoint. If ``trigger_seconds`` is set, it runs continuously instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, unix_date, unix_micros, xxhash64

from clickweave import presets
from clickweave.functions.times import epoch_day
from clickweave.keys import CLIENT_KEY
from clickweave.sessions.tables import session_table
from clickweave.settings import DEFAULTS, Settings
from clickweave.sources.inputs import read_input
from clickweave.sources.keyed_table import KeyedTable
from clickweave.sources.scratch import output_path
from clickweave.streaming import aggregates
from clickweave.streaming.purchase_credit import (
    PurchaseAttribution,
    event_table,
    purchases_and_landings,
)
from clickweave.streaming.runner import EventStream
from clickweave.streaming.visits import VisitMerge, client_events, visit_table

_CLIENT_BUCKETS = 32


def stream_event_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the export into a date-partitioned table of flattened, deduplicated events."""
    stream = EventStream(spark, data_dir, settings, aggregates.flat_events())
    return stream.append_to(output_path(spark, output_dir, "live_events"))


def stream_page_views_hourly(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain hourly page view counts. Late events are counted by event time."""
    path = output_path(spark, output_dir, "live_page_views")
    table = KeyedTable(
        spark, path, aggregates.PAGE_HOUR, part=epoch_day(unix_micros("hour_start"))
    )
    selection, measures = aggregates.hourly_page_views()
    return EventStream(spark, data_dir, settings, selection).summarize_into(
        table, measures
    )


def stream_session_facts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a live session table, updating counts, landing page and source as late events arrive."""
    table = session_table(spark, output_path(spark, output_dir, "live_sessions"))
    selection, measures = aggregates.live_sessions()
    return (
        EventStream(spark, data_dir, settings, selection)
        .summarize_into(table, measures)
        .drop("session_medium")
    )


def stream_user_properties(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = presets.CLIENT_PROPERTIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain each client's current user properties. Out-of-order events never overwrite newer values."""
    path = output_path(spark, output_dir, "live_user_properties")
    table = KeyedTable(
        spark, path, CLIENT_KEY, part=pmod(xxhash64(*CLIENT_KEY), lit(_CLIENT_BUCKETS))
    )
    selection, measures = aggregates.current_user_properties(settings)
    return EventStream(spark, data_dir, settings, selection).summarize_into(
        table, measures
    )


def stream_campaign_traffic(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain daily landing counts per campaign and return them with the reported clicks and cost.

    Platforms report and restate cost long after the traffic occurs, so cost is joined at read time.
    """
    cost_df = read_input(spark, data_dir, "campaign_report")
    path = output_path(spark, output_dir, "live_campaign_landings")
    table = KeyedTable(
        spark, path, aggregates.CAMPAIGN_DAY, part=unix_date("event_date")
    )
    selection, measures = aggregates.campaign_landings(settings)
    return aggregates.with_cost(
        EventStream(spark, data_dir, settings, selection).summarize_into(
            table, measures
        ),
        cost_df,
    )


def stream_inactivity_visits(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Sessionize each client's events with a 30-minute inactivity gap, for when session IDs are missing or stuck."""
    table = visit_table(spark, output_path(spark, output_dir, "live_visits"))
    stream = EventStream(spark, data_dir, settings, client_events())
    return stream.merge_into(table, VisitMerge(table), minds_repeats=True)


def stream_purchase_attribution(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Attribute each purchase to the client's last ad landing in the lookback window, even a late-arriving one."""
    purchases = event_table(spark, output_path(spark, output_dir, "live_purchases"))
    landings = event_table(spark, output_path(spark, output_dir, "live_landings"))
    attribution = PurchaseAttribution(purchases, landings, settings.lookback_days)
    stream = EventStream(spark, data_dir, settings, purchases_and_landings(settings))
    return stream.merge_into(purchases, attribution, minds_repeats=False)
