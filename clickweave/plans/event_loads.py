"""Incremental loads of the raw event table from a single export, daily shards or multiple properties."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators.repeats import deduplicate_by_day, deduplicate_with_bitmap
from clickweave.plans.refresh import (
    DailyTable,
    Refresh,
    incremental_start_date,
    needs_full_build,
    refreshing,
    unfinished_from,
)
from clickweave.settings import DEFAULTS, Settings
from clickweave.sources.properties import property_of_partition, property_path
from clickweave.sources.shards import find_shards, read_shards
from clickweave.sources.tables import (
    distinct_days,
    read_table,
    overwrite_partitions,
    require_columns,
    list_day_partitions,
    unsorted_writes,
    write_table,
)

_BY_DAY = ["event_date"]
_BY_DAY_AND_PROPERTY = ["event_date", "property_id"]

# Partition paths do not distinguish empty strings from nulls, and a property id is never null.
_DEFAULT_PROPERTY = {"property_id": ""}


def refresh_events(
    raw_events: DataFrame, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh the deduplicated event table. ``loaded_by`` records the type of load that last wrote each event."""
    table = DailyTable(path, _BY_DAY)
    with refreshing(
        raw_events.sparkSession,
        [table],
        partial(distinct_days, raw_events, "event_date"),
        settings,
    ) as refresh:
        events = deduplicate_by_day(refresh.select(raw_events)).withColumn(
            "loaded_by", refresh.loaded_by()
        )
        return refresh.store(events, table, arranged=True)


def refresh_from_shards(
    spark: SparkSession, shard_dir: str, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh the deduplicated event table from daily shards, reading only those in the refresh window."""
    table = DailyTable(path, _BY_DAY)
    shards = find_shards(spark, shard_dir, settings.start_date)
    with refreshing(
        spark, [table], shards.values, settings
    ) as refresh, unsorted_writes(spark):
        events = read_shards(
            spark,
            [
                shard
                for shard, day in shards.items()
                if refresh.is_full or day in refresh.days
            ],
        )
        return refresh.store(deduplicate_with_bitmap(events), table, arranged=True)


def refresh_combined_export(
    exports: DataFrame, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load rows from multiple properties, unmodified, into one table partitioned by date and property."""
    table = DailyTable(path, _BY_DAY_AND_PROPERTY)
    with refreshing(
        exports.sparkSession,
        [table],
        partial(distinct_days, exports, "event_date"),
        settings,
    ) as refresh:
        return refresh.store(refresh.select(exports), table).fillna(_DEFAULT_PROPERTY)


def refresh_from_property_shards(
    spark: SparkSession, export_dir: str, path: str, settings: Settings
) -> DataFrame:
    """Load each property's daily shards into one deduplicated table partitioned by date and property.

    Each property is refreshed from its own latest stored partitions, so a lagging export does not cause data loss.
    """
    table = DailyTable(path, _BY_DAY_AND_PROPERTY)

    def read_events_since(
        start_dates: Mapping[str, dt.date], refresh: Refresh
    ) -> DataFrame:
        def read_property(property_id: str, start_date: dt.date) -> DataFrame:
            folder = property_path(export_dir, property_id)
            effective_start = max(start_date, settings.start_date or start_date)
            return read_shards(
                spark, list(find_shards(spark, folder, effective_start)), property_id
            )

        events = reduce(
            DataFrame.unionByName, map(read_property, start_dates, start_dates.values())
        )
        return deduplicate_with_bitmap(events).withColumn(
            "loaded_by", refresh.loaded_by()
        )

    if needs_full_build(spark, settings, [table]):
        all_events = read_events_since(
            dict.fromkeys(settings.property_ids, dt.date.min), Refresh(None)
        )
        with unsorted_writes(spark):
            return write_table(all_events, *table, arranged=True).fillna(
                _DEFAULT_PROPERTY
            )

    partitions = sorted(
        (day, property_of_partition(folder), folder)
        for folder, day in list_day_partitions(spark, *table).items()
    )
    latest_dates = {property_id: day for day, property_id, _ in partitions}
    planned_starts = {
        property_id: incremental_start_date(latest_dates.get(property_id), settings)
        for property_id in settings.property_ids
    }
    with unfinished_from(spark, path, planned_starts) as start_dates, unsorted_writes(
        spark
    ):
        events = read_events_since(start_dates, Refresh(()))
        require_columns(path, events)
        stale_partitions = [
            folder
            for day, property_id, folder in partitions
            if property_id in start_dates and day >= start_dates[property_id]
        ]
        overwrite_partitions(events, *table, stale_partitions, arranged=True)
    return read_table(spark, path).fillna(_DEFAULT_PROPERTY)
