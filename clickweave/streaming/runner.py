"""Read the export as a file stream and write it to a table.

No stream sets a watermark, since that would drop events exported days late, and none uses Spark's state store.
Instead, each micro-batch reads the history it needs from the affected partitions of the stored tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, lit, struct, when
from pyspark.sql.types import StructType

from clickweave.events.staging import flatten_events
from clickweave.operators.summaries import (
    Measure,
    finalize_aggregates,
    compute_partial_aggregates,
    merge_partial_aggregates,
    partial_aggregate_columns,
)
from clickweave.settings import Settings
from clickweave.sources import files
from clickweave.sources.inputs import check_files, input_path
from clickweave.sources.keyed_table import KeyedTable
from clickweave.sources.schemas import WEB_EVENTS
from clickweave.sources.scratch import materialize, scratch_scope
from clickweave.sources.seen_events import EVENT_KEY, SeenEvents
from clickweave.sources.tables import distinct_days, empty_table, read_days

Merge = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Selection:
    """A stream's event filter and the columns it selects in addition to ``event_id`` and ``event_date``."""

    where: Column
    columns: Sequence[Column | str]


class EventStream:
    """A stream of selected events from existing and newly added export files."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings,
        selection: Selection,
    ) -> None:
        self._spark, self._settings = spark, settings
        path = input_path(data_dir, "web_events")
        # By default Spark ignores files more than a week older than the newest, which could skip restored files.
        reader = spark.readStream.options(
            maxFileAge="36500d", maxFilesPerTrigger=settings.files_per_batch
        )
        # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
        raw_df = reader.schema(WEB_EVENTS).parquet(
            path if files.is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"
        )
        events = flatten_events(raw_df.select("*", "_metadata.file_path"), settings)
        event = when(selection.where, struct(*EVENT_KEY, *selection.columns))
        self._rows = events.select(event.alias("event"), "file_path")

    def append_to(self, path: str) -> DataFrame:
        """Append events to a date-partitioned table, skipping those already stored so batch replays are idempotent."""

        def append_batch(events: DataFrame, batch_id: int) -> None:
            existing_events = read_days(
                self._spark,
                path,
                self._schema,
                "event_date",
                distinct_days(events, "event_date"),
            )
            new_events = events.join(
                existing_events, list(EVENT_KEY), "left_anti"
            ).hint("rebalance", "event_date")
            new_events.write.mode("append").partitionBy("event_date").parquet(path)

        self._run(append_batch, path)
        return (
            self._spark.read.schema(self._schema)
            .parquet(path)
            .select(*self._schema.names)
        )

    def summarize_into(
        self, table: KeyedTable, measures: Sequence[Measure]
    ) -> DataFrame:
        """Incrementally aggregate all events into ``table``, grouped by its keys."""

        def combine(partials_df: DataFrame) -> DataFrame:
            return finalize_aggregates(
                merge_partial_aggregates(partials_df, table.keys, measures),
                [*table.keys, *partial_aggregate_columns(measures)],
                measures,
            )

        def merge_batch(events: DataFrame, batch_id: int) -> None:
            table.accumulate(
                compute_partial_aggregates(
                    events, table.keys, measures, has_repeats=False
                ),
                batch_id,
                combine,
            )

        return self.merge_into(
            table,
            merge_batch,
            minds_repeats=any(measure.once_per for measure in measures),
        )

    def merge_into(
        self, table: KeyedTable, merge_batch: Merge, minds_repeats: bool
    ) -> DataFrame:
        """Pass each micro-batch and its ID to ``merge_batch``, whose last step must be an upsert into ``table``.

        Spark replays a batch that was interrupted. The replay is skipped if the batch was already committed.
        If ``minds_repeats`` is true, events seen in earlier batches are dropped before the merge.
        """

        def merge_if_uncommitted(events: DataFrame, batch_id: int) -> None:
            if batch_id > table.last_batch():
                merge_batch(
                    (
                        SeenEvents(table).first_arrivals(events, batch_id)
                        if minds_repeats
                        else events
                    ),
                    batch_id,
                )

        self._run(merge_if_uncommitted, table.path)
        # Batch 0 creates an empty table if the stream has not received any files yet.
        with scratch_scope():
            merge_if_uncommitted(empty_table(self._spark, self._schema), 0)
        return table.read()

    @property
    def _schema(self) -> StructType:
        return self._rows.schema["event"].dataType

    def _run(self, handler: Merge, table_path: str) -> None:
        """Process all available files and return, or run until stopped if ``trigger_seconds`` is set."""

        def handle_batch(batch_df: DataFrame, spark_batch_id: int) -> None:
            with scratch_scope():
                handler(self._distinct_events(batch_df), spark_batch_id + 1)

        writer = self._rows.writeStream.foreachBatch(handle_batch)
        if self._settings.trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self._settings.trigger_seconds} seconds"
            )
        query = writer.option("checkpointLocation", f"{table_path}/_checkpoint").start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _distinct_events(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate a batch's events and list its source files in one pass, then validate the files' schemas."""
        is_event = col("is_event")
        exploded_df = batch_df.withColumn("is_event", explode(lit([True, False])))
        exploded_df = exploded_df.select(
            when(is_event, col("event")), when(~is_event, col("file_path"))
        )
        distinct_df = materialize(
            exploded_df.toDF("event", "file_path").distinct(), "events"
        )
        uris = distinct_df.select("file_path").dropna().collect()
        check_files(self._spark, [files.from_uri(uri) for (uri,) in uris], WEB_EVENTS)
        return distinct_df.filter(isnotnull("event")).select("event.*")
