"""Track the event IDs already processed for a table, partitioned by day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_date

from clickweave.sources.keyed_table import KeyedTable
from clickweave.sources.scratch import materialize

EVENT_KEY = ("event_id", "event_date")


@dataclass(frozen=True)
class SeenEvents:
    """Deduplicates events across the batches of ``table``, however late a duplicate arrives.

    Duplicates share an export date, so each batch is checked only against the IDs stored for its own dates.
    """

    table: KeyedTable

    def unseen(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Return the events not seen in any earlier batch."""
        if self._ids.last_batch() < 0:
            return events
        seen_ids = self._ids.read_matching(events.select(*EVENT_KEY)).filter(
            col("batch") < batch_id
        )
        return events.join(seen_ids, list(EVENT_KEY), "left_anti")

    def first_arrivals(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Record and return the unseen events. The input must be distinct. A retried batch returns them again."""
        new_events = materialize(self.unseen(events, batch_id), "arrivals")
        self._ids.upsert(
            new_events.select(*EVENT_KEY, lit(batch_id).cast("long").alias("batch")),
            self._ids.last_batch() + 1,
        )
        return new_events

    @property
    def _ids(self) -> KeyedTable:
        return KeyedTable(
            self.table.spark,
            f"{self.table.path}/seen_events",
            EVENT_KEY,
            unix_date("event_date"),
        )
