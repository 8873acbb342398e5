"""Incremental refresh of the staged events and daily session tables by date partition."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from clickweave.ads.site_results import build_last_non_direct_rollup
from clickweave.attribution.last_touch import attribute, attribute_last_non_direct
from clickweave.events.staging import MAIN_COLUMNS, has_session, stage_events
from clickweave.functions.columns import named
from clickweave.functions.times import MICROS_PER_DAY
from clickweave.keys import CLIENT_KEY, SESSION_DAY_KEY
from clickweave.operators.lookups import null_safe_join, salted_null_key_join
from clickweave.plans.refresh import DailyTable, Refresh, refreshing
from clickweave.sessions import tables
from clickweave.sessions.channels import Channels
from clickweave.settings import DEFAULTS, Settings
from clickweave.sources.scratch import materialize
from clickweave.sources.tables import distinct_days

_SESSION_PARTITION_COLUMNS = ["session_partition_date"]


def refresh_staged_tables(
    raw_events: DataFrame,
    channels: Channels,
    folder: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the staged events, then derive the daily traffic sources and conversions from the stored events.

    Returns each stored event with the source, channel and conversions of its session day.
    """
    staged_table = DailyTable(f"{folder}/staged_events", ["event_date"])
    daily_tables = _daily_session_tables(
        folder, "session_traffic_sources_daily", "session_conversions_daily"
    )
    get_export_days = partial(distinct_days, raw_events, "event_date")
    with refreshing(
        raw_events.sparkSession,
        [staged_table, *daily_tables],
        get_export_days,
        settings,
        from_stored=True,
    ) as refresh:
        events = stage_events(refresh.select(raw_events), settings).withColumn(
            "loaded_by", refresh.loaded_by()
        )
        events = refresh.store(events, staged_table, arranged=True)
        refreshed_events = refresh.select(events)
        sources = refresh.store(
            tables.traffic_sources_daily(refreshed_events, channels), daily_tables[0]
        )
        conversions = refresh.store(
            tables.conversions_daily(refreshed_events, settings, has_repeats=False),
            daily_tables[1],
        )
    return _with_session_day(
        events,
        sources.drop("session_partition_timestamp").join(
            conversions, list(SESSION_DAY_KEY)
        ),
    )


def refresh_session_days(
    events: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh and join the daily session facts and dimension. A session day depends only on that day's events."""
    daily_tables = _daily_session_tables(
        folder, "session_facts_daily", "session_dim_daily"
    )
    with refreshing(
        events.sparkSession,
        daily_tables,
        partial(distinct_days, events, "event_date"),
        settings,
    ) as refresh:
        session_days = materialize(
            tables.summarize_session_days(refresh.select(events), settings),
            "session-days",
        )
        facts = refresh.store(tables.session_facts_daily(session_days), daily_tables[0])
        dim = refresh.store(
            tables.session_dim_daily(session_days, settings), daily_tables[1]
        )
    return facts.join(dim, [*SESSION_DAY_KEY, "session_partition_timestamp"])


def refresh_last_non_direct(
    events: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh last non-direct attribution. Touches may predate the refresh window and may have arrived late."""
    daily_tables = _daily_session_tables(folder, "last_non_direct_daily")
    with refreshing(
        events.sparkSession,
        daily_tables,
        partial(distinct_days, events, "event_date"),
        settings,
    ) as refresh:
        session_days = tables.summarize_session_days(
            refresh.select(events), settings, facts=False
        )
        touches = attribute_last_non_direct(
            _with_lookback_days(session_days, events, refresh, settings),
            settings.lookback_days,
        )
        return refresh.store(touches, daily_tables[0])


def refresh_campaign_attribution(
    events: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh the daily facts and dimension, the attributed session days, and their purchases by day and campaign.

    Each attributed session day is stored with the landing URL of its touch. The URL cannot be looked up in the
    dimension, since a late-arriving touch may fall outside the refresh window.
    """
    daily_tables = _daily_session_tables(
        folder, "credited_session_days", "session_facts_daily", "session_dim_daily"
    )
    rollup_table = DailyTable(f"{folder}/campaign_last_non_direct_daily", ["date_day"])
    get_export_days = partial(distinct_days, events, "event_date")
    with refreshing(
        events.sparkSession,
        daily_tables,
        get_export_days,
        settings,
        sparse=[rollup_table],
    ) as refresh:
        session_days = materialize(
            tables.summarize_session_days(refresh.select(events), settings),
            "session-days",
        )
        attributed = attribute(
            _with_lookback_days(session_days, events, refresh, settings),
            settings.lookback_days,
        )
        attributed = refresh.select(
            refresh.store(attributed, daily_tables[0]), "session_partition_date"
        )
        refresh.store(tables.session_facts_daily(session_days), daily_tables[1])
        refresh.store(tables.session_dim_daily(session_days, settings), daily_tables[2])
        return refresh.store(
            build_last_non_direct_rollup(attributed, settings), rollup_table
        )


def _daily_session_tables(folder: str, *names: str) -> list[DailyTable]:
    return [
        DailyTable(f"{folder}/{name}", _SESSION_PARTITION_COLUMNS) for name in names
    ]


def _with_lookback_days(
    session_days: DataFrame, events: DataFrame, refresh: Refresh, settings: Settings
) -> DataFrame:
    """Union the refreshed session days with the same clients' other session days in the lookback window.

    Lookback partitions are selected by event timestamp, since clock skew can put a timestamp far from its event date.
    """
    min_timestamp = (
        None
        if refresh.is_full
        else refresh.select(events).agg(F.min("event_timestamp")).first()[0]
    )
    if min_timestamp is None:
        return session_days
    lookback_events = events.filter(
        col("event_timestamp")
        >= min_timestamp - settings.lookback_days * MICROS_PER_DAY
    )
    lookback_window = Refresh(
        distinct_days(lookback_events, "event_date") - set(refresh.days)
    )
    lookback_session_days = tables.summarize_session_days(
        lookback_window.select(events), settings, facts=False
    )
    active_clients = refresh.select(events).select(*CLIENT_KEY).distinct()
    return session_days.unionByName(
        null_safe_join(lookback_session_days, active_clients, CLIENT_KEY, "left_semi"),
        allowMissingColumns=True,
    )


def _with_session_day(events: DataFrame, session_days: DataFrame) -> DataFrame:
    join_key = when(has_session(), struct(*SESSION_DAY_KEY)).alias("_key")
    events = events.withColumn("session_partition_date", col("event_date")).select(
        *MAIN_COLUMNS, "loaded_by", join_key
    )
    joined = salted_null_key_join(
        events,
        session_days.select(join_key, "*").drop(*SESSION_DAY_KEY),
        "_key",
        ["event_id"],
    )
    return joined.select(
        *map(named, joined.drop("_key", "loaded_by").columns), "loaded_by"
    )
