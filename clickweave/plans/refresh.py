"""Select the day partitions to overwrite in tables that are built in full once and then refreshed incrementally.

Overwriting the last few days picks up late-arriving rows. Each run records its start date before writing any data,
so after a failure the next run restarts from that date, however up to date the tables appear.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickweave.settings import Settings
from clickweave.sources import files
from clickweave.sources.tables import (
    is_committed,
    overwrite_day_partitions,
    list_day_partitions,
    write_table,
)

_UNFINISHED_FILE = "_UNFINISHED.json"


class DailyTable(NamedTuple):
    """A stored table whose first partition column is a date."""

    path: str
    partition_by: Sequence[str]


@dataclass(frozen=True)
class Refresh:
    """The days to process in a run, or None for a full refresh."""

    days: Collection[dt.date] | None
    in_place: bool = False
    """Whether all rows the run writes are read from per-day files and so need no repartitioning."""

    @property
    def is_full(self) -> bool:
        return self.days is None

    def loaded_by(self) -> Column:
        """Return the load type (full or incremental) as a literal column."""
        return lit("full" if self.is_full else "incremental")

    def select(self, df: DataFrame, day_column: str = "event_date") -> DataFrame:
        """Filter to the selected days. The predicate is pushed down to the scan, which skips other days' files."""
        return (
            df if self.is_full else df.filter(col(day_column).isin(sorted(self.days)))
        )

    def store(
        self, df: DataFrame, table: DailyTable, arranged: bool = False
    ) -> DataFrame:
        """Overwrite the selected day partitions and return the whole table."""
        arranged = arranged or self.in_place
        return (
            write_table(df, *table, arranged)
            if self.is_full
            else overwrite_day_partitions(df, *table, self.days, arranged)
        )


@contextmanager
def refreshing(
    spark: SparkSession,
    tables: Sequence[DailyTable],
    export_days: Callable[[], Collection[dt.date]],
    settings: Settings,
    from_stored: bool = False,
    sparse: Sequence[DailyTable] = (),
) -> Iterator[Refresh]:
    """Yield a refresh plan for ``tables``, to be executed inside the ``with`` block.

    An incremental plan covers the export's last ``incremental_days``. With ``catch_up`` enabled, if the first table
    ends before that window, the plan extends back to that table's own last days to avoid a gap. With ``from_stored``
    it always starts from those days. It also backfills all days after each other table's latest partition, except
    for ``sparse`` tables, where days may have no rows.
    """
    if needs_full_build(spark, settings, [*tables, *sparse]):
        yield Refresh(None)
        return
    source_days = set(export_days())
    days_by_table = [
        set(list_day_partitions(spark, *table).values()) for table in tables
    ]
    if not source_days:
        yield Refresh(())
        return

    start_date = incremental_start_date(max(source_days), settings)
    if settings.catch_up:
        last_stored_day = max(days_by_table[0], default=None)
        if from_stored or last_stored_day is None or last_stored_day < start_date:
            start_date = incremental_start_date(last_stored_day, settings)
        start_date = min(
            [
                start_date,
                *(max(days) + dt.timedelta(days=1) for days in days_by_table if days),
            ]
        )
    with unfinished_from(spark, tables[0].path, {"all": start_date}) as start_dates:
        yield Refresh(
            {
                day
                for day in source_days.union(*days_by_table)
                if start_dates["all"] <= day <= max(source_days)
            }
        )


@contextmanager
def unfinished_from(
    spark: SparkSession, path: str, first_days: Mapping[str, dt.date]
) -> Iterator[dict[str, dt.date]]:
    """Yield start dates, moved back to cover any failed run. A marker file keeps them until the block succeeds."""
    marker_path = f"{path}/{_UNFINISHED_FILE}"
    pending_dates = {
        name: dt.date.fromisoformat(day)
        for name, day in (files.read_json(spark, marker_path) or {}).items()
    }
    start_dates = {
        name: min(day, pending_dates.pop(name, day)) for name, day in first_days.items()
    }
    files.write_text(
        spark, marker_path, json.dumps(pending_dates | start_dates, default=str)
    )
    yield start_dates
    files.write_text(spark, marker_path, json.dumps(pending_dates, default=str))


def incremental_start_date(end_date: dt.date | None, settings: Settings) -> dt.date:
    """Return the start of the ``incremental_days`` window ending on ``end_date``, or ``date.min`` if that is None."""
    if end_date is None:
        return dt.date.min
    return dt.date.fromordinal(
        max(end_date.toordinal() - settings.required_incremental_days() + 1, 1)
    )


def needs_full_build(
    spark: SparkSession, settings: Settings, tables: Sequence[DailyTable]
) -> bool:
    """Return whether a full refresh is requested or any table has never completed a full build."""
    settings.required_incremental_days()
    return settings.full_refresh or not all(
        is_committed(spark, table.path) for table in tables
    )
