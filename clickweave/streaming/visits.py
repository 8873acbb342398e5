"""Sessionize each client's events into visits using an inactivity timeout."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lit,
)

from clickweave.events.staging import has_client
from clickweave.functions.columns import is_event
from clickweave.functions.times import MICROS_PER_MINUTE, epoch_day, floor_timestamp
from clickweave.keys import CLIENT_KEY
from clickweave.sources.keyed_table import KeyedTable
from clickweave.sources.scratch import materialize
from clickweave.streaming.runner import Selection

_COUNT_COLUMNS = ("events", "page_views", "purchases")


def visit_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the visits table, partitioned by start day."""
    start_day = epoch_day(col("start_timestamp"))
    return KeyedTable(
        spark,
        path,
        ("start_timestamp", *CLIENT_KEY),
        part=start_day,
        time_column="end_timestamp",
    )


def client_events() -> Selection:
    """Return the input selection for ``VisitMerge``: events that have a client."""
    return Selection(has_client(), [*CLIENT_KEY, "event_timestamp", "event_name"])


@dataclass(frozen=True)
class VisitMerge:
    """Upserts visits from new events, which may extend a stored visit or merge several.

    Events are pre-aggregated into tumbling windows as long as the inactivity timeout (``silence``), since events in
    one window always share a visit. This bounds the rows per client by the time range, regardless of event volume.
    """

    table: KeyedTable
    silence: int = 30 * MICROS_PER_MINUTE

    def __call__(self, events: DataFrame, batch: int) -> None:
        spans = self._spans(events)
        if self.table.last_batch() >= 0 and not events.isEmpty():
            spans = materialize(spans, "spans")
            lookback_start = (
                spans.agg(F.min("start_timestamp")).first()[0] - self.silence
            )
            stored_visits = self.table.read_matching(
                spans.select(*CLIENT_KEY), since=lookback_start
            )
            spans = spans.unionByName(
                stored_visits.withColumn("stored_start", col("start_timestamp"))
            )

        changed_visits = self._visits(spans).filter("has_news")
        # If a stored visit now starts earlier or was merged into another, its old key must be deleted.
        start_keys = explode(array_union(array("start"), "stored_starts")).alias(
            "start_timestamp"
        )
        updates = changed_visits.select(
            *CLIENT_KEY, start_keys, "end_timestamp", *_COUNT_COLUMNS, "start"
        )
        is_removed = col("start_timestamp") != col("start")
        self.table.upsert(
            updates.withColumn(self.table.REMOVED, is_removed).drop("start"), batch
        )

    def _spans(self, events: DataFrame) -> DataFrame:
        periods = events.groupBy(
            *CLIENT_KEY,
            floor_timestamp(col("event_timestamp"), self.silence).alias("period"),
        ).agg(
            F.min("event_timestamp").alias("start_timestamp"),
            F.max("event_timestamp").alias("end_timestamp"),
            count("*").alias("events"),
            count_if(is_event("page_view")).alias("page_views"),
            count_if(is_event("purchase")).alias("purchases"),
        )
        return periods.drop("period").withColumn("stored_start", lit(None).cast("long"))

    def _visits(self, spans: DataFrame) -> DataFrame:
        client_window = Window.partitionBy(*reversed(CLIENT_KEY)).orderBy(
            "start_timestamp"
        )
        previous_max_end = F.max("end_timestamp").over(
            client_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_timeout = col("start_timestamp") - previous_max_end > self.silence
        return (
            spans.withColumn("after_silence", exceeds_timeout)
            .withColumn("visit", count_if("after_silence").over(client_window))
            .groupBy(*CLIENT_KEY, "visit")
            .agg(
                F.min("start_timestamp").alias("start"),
                F.max("end_timestamp").alias("end_timestamp"),
                *(F.sum(column).alias(column) for column in _COUNT_COLUMNS),
                collect_list("stored_start").alias("stored_starts"),
                bool_or(isnull("stored_start")).alias("has_news"),
            )
        )
