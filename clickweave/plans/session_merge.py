"""Maintain cross-day session facts by incrementally merging export batches instead of rebuilding the table."""

from __future__ import annotations

import datetime as dt
import json
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds

from clickweave.events.staging import has_client
from clickweave.functions.columns import named
from clickweave.keys import SESSION_KEY
from clickweave.operators.repeats import distinct_events
from clickweave.sessions import measures
from clickweave.sessions.tables import (
    START_COLUMNS,
    fact_columns,
    fact_measures,
    session_facts,
    session_table,
)
from clickweave.settings import Settings, SettingsError
from clickweave.sources import files
from clickweave.sources.keyed_table import KeyedTable
from clickweave.sources.scratch import scratch_scope
from clickweave.sources.seen_events import SeenEvents

_BATCH_ENDS_FILE = "_BATCH_ENDS.json"
_EVENT_COLUMNS = (
    *SESSION_KEY,
    "session_number",
    "event_date",
    "event_timestamp",
    "event_name",
    "event_value_in_usd",
)


def merge_export_batches(events: DataFrame, path: str, settings: Settings) -> DataFrame:
    """Merge the batches that end at midnight UTC on ``export_batch_ends``, numbered from 1, and return the table.

    A batch is closed once the export has rows at or after its end, and is never read again. While a batch is open,
    its event IDs are recorded so that each run merges only newly arrived events.
    """
    table = session_table(events.sparkSession, path)
    _record_batch_ends(table, [day.isoformat() for day in settings.export_batch_ends])
    batch_ends = [
        dt.datetime.combine(day, dt.time(), dt.UTC)
        for day in settings.export_batch_ends
    ]
    exported_at = col("exported_at")
    last_closed_batch = table.note() or 0
    seen_events = SeenEvents(table)
    if last_closed_batch:
        events = events.filter(exported_at >= batch_ends[last_closed_batch - 1])
    high_watermark = events.agg(unix_seconds(F.max(exported_at))).first()[0]

    for batch_number, (start, end) in list(
        enumerate(pairwise([None, *batch_ends]), start=1)
    )[last_closed_batch:]:
        batch_df = events if start is None else events.filter(exported_at >= start)
        batch_df = distinct_events(
            batch_df.filter((exported_at < end) & has_client()), *_EVENT_COLUMNS
        )
        merge_id = table.last_batch() + 1
        with scratch_scope():
            if high_watermark is not None and high_watermark >= end.timestamp():
                last_closed_batch, new_events = batch_number, seen_events.unseen(
                    batch_df, merge_id
                )
            else:
                new_events = seen_events.first_arrivals(batch_df, merge_id)
            table.accumulate(
                _build_batch_facts(new_events, batch_number, settings),
                merge_id,
                lambda df: _merged(df, settings),
                note=last_closed_batch,
            )
    return table.read()


def _record_batch_ends(table: KeyedTable, batch_ends: list[str]) -> None:
    if not batch_ends:
        raise SettingsError("this job needs export_batch_ends")
    recorded_ends = (
        files.read_json(table.spark, f"{table.path}/{_BATCH_ENDS_FILE}") or []
    )
    if batch_ends[: len(recorded_ends)] != recorded_ends:
        raise SettingsError(
            f"export_batch_ends must begin with the dates already merged, which are {recorded_ends}"
        )
    if batch_ends != recorded_ends:
        files.write_text(
            table.spark, f"{table.path}/{_BATCH_ENDS_FILE}", json.dumps(batch_ends)
        )


def _build_batch_facts(
    events: DataFrame, batch_number: int, settings: Settings
) -> DataFrame:
    sessions = measures.aggregate_by_session(
        events, *measures.start(), *fact_measures(settings), has_repeats=False
    )
    return session_facts(sessions, settings).withColumns(
        {"first_batch": lit(batch_number), "last_batch": lit(batch_number)}
    )


def _merged(facts: DataFrame, settings: Settings) -> DataFrame:
    agg_funcs = dict.fromkeys(START_COLUMNS, F.min) | dict.fromkeys(
        fact_columns(settings), F.sum
    )
    agg_funcs |= {"first_batch": F.min, "last_batch": F.max}
    return facts.groupBy(*SESSION_KEY).agg(
        *(
            agg_func(named(column)).alias(column)
            for column, agg_func in agg_funcs.items()
        )
    )
