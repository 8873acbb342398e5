"""Member data erasure: delete members' events from the stored tables and recompute downstream tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from clickweave.clients.dimensions import client_dim
from clickweave.events.staging import has_client
from clickweave.functions.columns import is_non_empty
from clickweave.keys import CLIENT_KEY
from clickweave.operators.lookups import null_safe_join, salted_null_key_join
from clickweave.plans.refresh import DailyTable, Refresh
from clickweave.sessions.tables import session_facts_daily, summarize_session_days
from clickweave.sources.scratch import materialize, scratch_scope
from clickweave.sources.tables import (
    is_committed,
    read_table,
    unsorted_writes,
    write_parts,
    write_table,
)

# Maximum number of erased event ids in a single broadcast.
_BROADCAST_IDS = 1_000_000


def erase_members(requests: DataFrame, folder: str) -> None:
    """Erase the requested members (``user_id``) from ``staged_events``, ``session_facts_daily`` and ``client_dim``.

    Deletes their own events and all events from clients that only they have used. Only the affected date partitions
    are rewritten. To make retries safe, the list of events to erase is persisted first and cleared last, since client
    ownership cannot be derived from partially erased tables. A backup of the remaining events in those partitions is
    kept until the list is cleared, so an interrupted partition overwrite loses no data.
    """
    spark = requests.sparkSession
    list_path = f"{folder}/events_being_erased"
    if is_committed(spark, list_path):
        _apply_pending_erasures(spark, folder, list_path)
    with scratch_scope():
        write_table(
            _find_events_to_erase(
                read_table(spark, f"{folder}/staged_events"), requests
            ),
            list_path,
        )
    _apply_pending_erasures(spark, folder, list_path)


def _find_events_to_erase(events: DataFrame, requests: DataFrame) -> DataFrame:
    events = events.select(
        "event_id", "event_date", *CLIENT_KEY, "client_key", "user_id"
    )
    members = (
        requests.filter(is_non_empty("user_id"))
        .select("user_id", lit(True).alias("is_requested"))
        .distinct()
    )
    sign_ins = (
        events.filter(has_client() & is_non_empty("user_id"))
        .select("client_key", "user_id")
        .distinct()
    )
    all_requested = (F.count("is_requested") == F.count("*")).alias("is_theirs_alone")
    clients = (
        null_safe_join(sign_ins, members, ["user_id"])
        .groupBy("client_key")
        .agg(all_requested)
        .filter("is_theirs_alone")
    )
    for lookup, join_key in ((members, "user_id"), (clients, "client_key")):
        events = salted_null_key_join(
            events, materialize(lookup, "erased"), join_key, spread_by=["event_id"]
        )
    return events.filter(col("is_requested") | col("is_theirs_alone")).select(
        "event_id", "event_date", *CLIENT_KEY
    )


def _apply_pending_erasures(spark: SparkSession, folder: str, list_path: str) -> None:
    erasures = read_table(spark, list_path)
    counts_by_day = dict(erasures.groupBy("event_date").count().collect())
    refresh = Refresh(set(counts_by_day))
    if not refresh.days:
        return
    events = _erase_events(
        erasures,
        counts_by_day,
        f"{folder}/staged_events",
        f"{list_path}/_remaining/events",
    )
    daily_facts = session_facts_daily(
        summarize_session_days(refresh.select(events), has_repeats=False)
    )
    refresh.store(
        daily_facts,
        DailyTable(f"{folder}/session_facts_daily", ["session_partition_date"]),
    )
    with scratch_scope():
        _rebuild_clients(
            events, erasures.select(*CLIENT_KEY).distinct(), f"{folder}/client_dim"
        )
    write_table(erasures.limit(0), list_path)


def _erase_events(
    erasures: DataFrame,
    counts_by_day: Mapping[dt.date, int],
    path: str,
    backup_path: str,
) -> DataFrame:
    """Overwrite the affected partitions from a backup of their remaining events and return the full table.

    Neither write shuffles the events. If an interrupted run left a backup, only missing events are restored from it.
    """
    spark = erasures.sparkSession
    staged_table = DailyTable(path, ["event_date"])
    refresh = Refresh(set(counts_by_day))
    events = read_table(spark, path)
    if is_committed(spark, backup_path):
        remaining = _exclude_events(refresh.select(events), erasures)
        return refresh.store(
            remaining.unionByName(
                _exclude_events(read_table(spark, backup_path), remaining)
            ),
            staged_table,
        )

    parts = [
        _exclude_events(
            batch.select(events),
            (
                broadcast(batch.select(erasures))
                if id_count <= _BROADCAST_IDS
                else batch.select(erasures)
            ),
        )
        for batch, id_count in _batch_days(counts_by_day)
    ]
    with unsorted_writes(spark):
        return Refresh(refresh.days, in_place=True).store(
            write_parts(parts, backup_path), staged_table
        )


def _batch_days(counts_by_day: Mapping[dt.date, int]) -> Iterator[tuple[Refresh, int]]:
    """Yield batches of days with their erasure counts. Only a single-day batch can exceed the broadcast limit."""
    days, id_count = [], 0
    for day, count in sorted(counts_by_day.items()):
        if days and id_count + count > _BROADCAST_IDS:
            yield Refresh(days), id_count
            days, id_count = [], 0
        days.append(day)
        id_count += count
    yield Refresh(days), id_count


def _exclude_events(events: DataFrame, excluded_events: DataFrame) -> DataFrame:
    return null_safe_join(
        events, excluded_events.select("event_id"), ["event_id"], "left_anti"
    )


def _rebuild_clients(events: DataFrame, affected_clients: DataFrame, path: str) -> None:
    """Rebuild the affected clients' rows, or the whole table if an interrupted run left it partially written."""
    if not is_committed(events.sparkSession, path):
        write_table(client_dim(events, has_repeats=False), path)
        return
    unaffected_clients = null_safe_join(
        read_table(events.sparkSession, path), affected_clients, CLIENT_KEY, "left_anti"
    )
    rebuilt_clients = client_dim(
        null_safe_join(events, affected_clients, CLIENT_KEY, "left_semi"),
        has_repeats=False,
    )
    write_table(
        materialize(unaffected_clients.unionByName(rebuilt_clients), "clients"), path
    )
