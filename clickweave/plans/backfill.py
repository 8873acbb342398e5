"""Backfill of the staged events table for an earlier start date or changed staging parameters."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from clickweave.events.staging import (
    filter_from_start_date,
    stage_events,
    hash_staging_options,
)
from clickweave.plans.refresh import Refresh
from clickweave.settings import Settings
from clickweave.sources.schemas import WEB_EVENTS
from clickweave.sources.tables import (
    distinct_days,
    overwrite_partitions,
    commit_table,
    read_days,
    list_day_partitions,
)

_PARTITION_COLUMNS = ["event_date"]


def backfill_staged_events(
    raw_events: DataFrame, path: str, settings: Settings
) -> DataFrame:
    """Backfill days that are missing or were staged with different settings, and return the table from the start date.

    Days are processed in batches of ``backfill_days``. Staged events store a hash of their settings, so an interrupted
    run resumes where it left off. A stored day that is no longer in the export is restaged from its own nested columns.
    New columns become visible to readers only once every partition has them.
    """
    spark = raw_events.sparkSession
    exported_days = distinct_days(
        filter_from_start_date(raw_events, settings), "event_date"
    )
    stored_days = set(list_day_partitions(spark, path, _PARTITION_COLUMNS).values())
    hashes = read_days(
        spark,
        path,
        StructType.fromDDL("staged_with string, event_date date"),
        "event_date",
        stored_days,
    )
    up_to_date_days = distinct_days(
        hashes.filter(hashes.staged_with == hash_staging_options(settings)),
        "event_date",
    )
    pending_days = sorted((exported_days | stored_days) - up_to_date_days, reverse=True)

    for start in range(0, len(pending_days), settings.backfill_days):
        batch_days = set(pending_days[start : start + settings.backfill_days])
        stored_only_events = read_days(
            spark, path, WEB_EVENTS, "event_date", batch_days - exported_days
        )
        events = (
            Refresh(batch_days & exported_days)
            .select(raw_events)
            .unionByName(stored_only_events)
        )
        staged = stage_events(events, dataclasses.replace(settings, start_date=None))
        overwrite_partitions(staged, path, _PARTITION_COLUMNS, arranged=True)
    return filter_from_start_date(
        commit_table(spark, path, stage_events(raw_events.limit(0), settings).schema),
        settings,
    )
