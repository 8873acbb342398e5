"""Incrementally refresh both paid reports, rewriting only affected partitions while matching a full rebuild.

Per-day digests of each input detect changed days, however old. Only the events of those days are re-aggregated.
Sessions and attribution are then recomputed for the clients whose summaries changed. Report partitions are rewritten
for the days on which those results differ, and for days with changed cost data or an ID whose name changed.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, xxhash64
from pyspark.sql.types import DataType, StructType

from clickweave.ads.claims import (
    get_conversion_table_names,
    aggregate_daily_conversions,
)
from clickweave.ads.names import ID_PARAMETERS, AdNames
from clickweave.ads.reports import REPORT_BUILDERS, get_cost_table_names
from clickweave.ads.site_results import extract_touch_id
from clickweave.attribution.last_touch import attribute
from clickweave.events.staging import flatten_events, session_events
from clickweave.functions.columns import named
from clickweave.keys import CLIENT_KEY, SESSION_KEY, SESSION_DAY_KEY
from clickweave.operators.lookups import null_safe_join
from clickweave.operators.summaries import (
    finalize_aggregates,
    compute_partial_aggregates,
    merge_partial_aggregates,
)
from clickweave.plans.refresh import DailyTable, Refresh
from clickweave.plans.steps import run_concurrently
from clickweave.sessions.mart import session_mart
from clickweave.sessions.tables import attribute_measures, fact_measures
from clickweave.settings import Settings
from clickweave.sources import files
from clickweave.sources.scratch import materialize, scratch_scope
from clickweave.sources.tables import (
    distinct_days,
    is_committed,
    read_table,
    write_table,
)

Digests = dict[str, str]

_DAY = "session_partition_date"
_START = "session_start_date"

# A sort-merge join is fastest with the highest-cardinality key first.
_CLIENT_KEY = ("user_pseudo_id", "stream_id")


class PaidReportRefresh:
    """A single refresh run. Pending days are saved first and digests last, so a failed run is safe to retry."""

    def __init__(
        self, inputs: Mapping[str, DataFrame], output_dir: str, settings: Settings
    ) -> None:
        settings.require_names()
        self._inputs, self._settings = inputs, settings
        self._events = flatten_events(inputs["web_events"], settings)
        self._spark = self._events.sparkSession
        self._measures = [*attribute_measures(settings), *fact_measures(settings)]

        sources_dir = f"{output_dir}/paid_report_sources"
        self._summaries = DailyTable(f"{sources_dir}/session_day_summaries", [_DAY])
        self._sessions = DailyTable(f"{sources_dir}/sessions", (_START,))
        self._credits = DailyTable(f"{sources_dir}/credited_session_days", (_DAY,))
        self._site_tables = (self._sessions, self._credits)
        self._reports = {
            level: DailyTable(f"{output_dir}/{level}_report_enriched", ["date_day"])
            for level in REPORT_BUILDERS
        }
        self._names_path = f"{sources_dir}/ad_name_mappings"
        self._state_path = f"{sources_dir}/_STATE.json"
        self._state = files.read_json(self._spark, self._state_path)
        self._opened: dict[str, DataFrame] = {}

    def run(self) -> dict[str, DataFrame]:
        """Refresh the tables and return the reports keyed by level."""
        digests = self._for_each(self._inputs, self._input_digests)
        settings_repr = repr(dataclasses.replace(self._settings, full_refresh=False))
        with scratch_scope():
            if self._can_go_on(settings_repr):
                self._refresh(
                    {
                        name: changed_days(self._state["digests"][name], current)
                        for name, current in digests.items()
                    }
                )
            else:
                self._build()
        self._save(
            {
                "settings": settings_repr,
                "digests": digests,
                "due": [],
                "is_settled": True,
            }
        )
        return {level: self._open(table) for level, table in self._reports.items()}

    def _input_digests(self, name: str) -> Digests:
        if name == "web_events":
            return day_digests(
                self._events.select("event_date", "event_id"), "event_date"
            )
        return day_digests(self._inputs[name], "date_day")

    def _can_go_on(self, settings: str) -> bool:
        if (
            self._settings.full_refresh
            or not self._state
            or self._state["settings"] != settings
        ):
            return False
        tables = (
            self._summaries,
            self._sessions,
            self._credits,
            *self._reports.values(),
        )
        return all(
            is_committed(self._spark, path)
            for path in (self._names_path, *(table.path for table in tables))
        )

    def _build(self) -> None:
        self._save(None)
        run_concurrently(
            self._spark,
            self._build_site_tables,
            lambda: write_table(self._current_names(), self._names_path),
        )
        self._for_each(
            REPORT_BUILDERS, partial(self._store_report, refresh=Refresh(None))
        )

    def _build_site_tables(self) -> None:
        full_refresh = Refresh(None)
        summaries = self._store_summaries(full_refresh)
        self._for_each(
            self._site_tables,
            lambda table: self._store(
                full_refresh, self._rows(table, summaries), table
            ),
        )

    def _refresh(self, changed: Mapping[str, set[dt.date]]) -> None:
        refresh_site = partial(
            self._refresh_site_tables, Refresh(changed["web_events"] | self._due_days())
        )
        _, renames = run_concurrently(
            self._spark,
            refresh_site,
            lambda: self._find_renames() if changed["ad_report"] else None,
        )
        if renames:
            self._refresh_names(*renames)
        self._for_each(REPORT_BUILDERS, partial(self._refresh_report, changed=changed))

    def _refresh_report(self, level: str, changed: Mapping[str, set[dt.date]]) -> None:
        if days := self._due_days().union(
            *(changed[table] for table in get_cost_table_names(level, self._settings))
        ):
            self._store_report(level, Refresh(days))

    def _refresh_site_tables(self, refresh: Refresh) -> None:
        if not refresh.days:
            return
        changed_clients = materialize(self._refresh_summaries(refresh), "clients")
        summaries = materialize(
            null_safe_join(
                self._open(self._summaries), changed_clients, _CLIENT_KEY, "left_semi"
            ),
            "days",
        )

        def recompute_table(table: DailyTable) -> tuple[DataFrame, set[dt.date]]:
            (day_column,), stored_df = table.partition_by, self._open(table)
            recomputed_df, old_digests = run_concurrently(
                self._spark,
                lambda: materialize(self._rows(table, summaries), "site-rows"),
                lambda: day_digests(
                    null_safe_join(
                        stored_df, changed_clients, _CLIENT_KEY, "left_semi"
                    ),
                    day_column,
                ),
            )
            unchanged_df = null_safe_join(
                stored_df, changed_clients, _CLIENT_KEY, "left_anti"
            )
            return unchanged_df.unionByName(recomputed_df), changed_days(
                old_digests, day_digests(recomputed_df, day_column)
            )

        # Write the attribution table last: after a failure, it still shows which clients had events on the changed days.
        for table, (df, days) in self._for_each(
            self._site_tables, recompute_table
        ).items():
            self._add_due_days(days)
            self._store(Refresh(days), df, table)

    def _refresh_summaries(self, refresh: Refresh) -> DataFrame:
        """Re-aggregate the selected days and return the clients whose summaries changed.

        An interrupted run may already have overwritten the summaries. In that case, return all clients on those days.
        """
        if not self._state.get("is_settled"):
            tables = (self._store_summaries(refresh), self._open(self._credits))
            current_clients, previous_clients = (
                refresh.select(df, _DAY).select(*CLIENT_KEY) for df in tables
            )
            return current_clients.union(previous_clients).distinct()

        def hash_summaries(summaries: DataFrame) -> DataFrame:
            digest = xxhash64(
                *_with_null_flags(
                    [(named(field.name), field.dataType) for field in summaries.schema]
                )
            )
            return refresh.select(summaries, _DAY).select(
                *CLIENT_KEY, digest.alias("digest")
            )

        old_digests = materialize(
            hash_summaries(self._open(self._summaries)), "digests"
        )
        self._save(self._state | {"is_settled": False})
        digest_counts = (
            old_digests.union(hash_summaries(self._store_summaries(refresh)))
            .groupBy(*CLIENT_KEY, "digest")
            .count()
        )
        return digest_counts.filter(col("count") == 1).select(*CLIENT_KEY).distinct()

    def _find_renames(self) -> tuple[DataFrame, DataFrame] | None:
        """Return the current name mappings and the IDs whose mappings changed, or None if none did."""
        stored_names = read_table(self._spark, self._names_path)
        names = materialize(self._current_names(), "names")
        renamed_ids = materialize(
            names.subtract(stored_names)
            .union(stored_names.subtract(names))
            .select("level", "id"),
            "renamed",
        )
        return None if renamed_ids.isEmpty() else (names, renamed_ids)

    def _refresh_names(self, names: DataFrame, renamed_ids: DataFrame) -> None:
        landing_ids = _ids(
            col(f"session_{parameter}") for parameter in ID_PARAMETERS.values()
        )
        touch_ids = _ids(
            extract_touch_id(level, self._settings) for level in ID_PARAMETERS
        )
        purchases = self._open(self._credits).filter(col("purchase_count") > 0)
        ids_by_day = (
            purchases.select(_DAY, touch_ids)
            .union(self._open(self._sessions).select(_START, landing_ids))
            .distinct()
        )
        self._add_due_days(
            distinct_days(
                ids_by_day.join(renamed_ids, ["level", "id"], "left_semi"), _DAY
            )
        )
        write_table(names, self._names_path)

    def _store_summaries(self, refresh: Refresh) -> DataFrame:
        events = session_events(refresh.select(self._events)).withColumn(
            _DAY, col("event_date")
        )
        return self._store(
            refresh,
            compute_partial_aggregates(events, SESSION_DAY_KEY, self._measures),
            self._summaries,
        )

    def _rows(self, table: DailyTable, summaries: DataFrame) -> DataFrame:
        if table is self._credits:
            return attribute(
                finalize_aggregates(summaries, SESSION_DAY_KEY, self._measures),
                self._settings.lookback_days,
            )
        sessions = finalize_aggregates(
            merge_partial_aggregates(summaries, SESSION_KEY, self._measures),
            SESSION_KEY,
            self._measures,
        )
        return session_mart(sessions, self._settings)

    def _current_names(self) -> DataFrame:
        return AdNames.from_report(
            self._inputs["ad_report"], self._settings.latest_names_only
        ).as_table()

    def _store_report(self, level: str, refresh: Refresh) -> None:
        conversion_dfs = [
            refresh.select(self._inputs[table], "date_day")
            for table in get_conversion_table_names(level, self._settings)
        ]
        report_df = REPORT_BUILDERS[level](
            refresh.select(self._inputs[f"{level}_report"], "date_day"),
            aggregate_daily_conversions(conversion_dfs, f"{level}_id"),
            refresh.select(self._open(self._sessions), _START),
            refresh.select(self._open(self._credits), _DAY),
            AdNames.from_table(read_table(self._spark, self._names_path)),
            self._settings,
        )
        self._store(refresh, report_df, self._reports[level])

    def _for_each(self, items: Collection, step: Callable) -> dict:
        return dict(
            zip(
                items,
                run_concurrently(self._spark, *(partial(step, item) for item in items)),
            )
        )

    def _open(self, table: DailyTable) -> DataFrame:
        if table.path not in self._opened:
            self._opened[table.path] = read_table(self._spark, table.path)
        return self._opened[table.path]

    def _store(self, refresh: Refresh, df: DataFrame, table: DailyTable) -> DataFrame:
        self._opened[table.path] = refresh.store(df, table)
        return self._opened[table.path]

    def _due_days(self) -> set[dt.date]:
        return set(map(dt.date.fromisoformat, self._state["due"]))

    def _add_due_days(self, days: Iterable[dt.date]) -> None:
        self._save(
            self._state | {"due": sorted(map(str, self._due_days().union(days)))}
        )

    def _save(self, state: dict | None) -> None:
        self._state = state
        files.write_text(self._spark, self._state_path, json.dumps(state))


def day_digests(df: DataFrame, day_column: str) -> Digests:
    """Compute an order-independent digest of each day's rows. Doubles are rounded to ignore floating-point noise."""
    columns = [
        F.round(named(name), 6) if dtype == "double" else named(name)
        for name, dtype in df.dtypes
    ]
    # xxhash64 skips nulls, so without null flags it would miss a value shifting to an adjacent column.
    row_hash = xxhash64(*columns, *(column.isNull() for column in columns)).cast(
        "decimal(20, 0)"
    )
    return {
        str(day): str(digest)
        for day, digest in df.groupBy(day_column).agg(F.sum(row_hash)).collect()
    }


def changed_days(before: Digests, after: Digests) -> set[dt.date]:
    """Return the days that were added, removed or modified."""
    return {dt.date.fromisoformat(day) for day, _ in before.items() ^ after.items()}


def _with_null_flags(
    typed_columns: Iterable[tuple[Column, DataType]],
) -> Iterator[Column]:
    """Yield each column's null flag and value, recursively flattening structs."""
    for column, dtype in typed_columns:
        yield column.isNull()
        if isinstance(dtype, StructType):
            yield from _with_null_flags(
                [(column[field.name], field.dataType) for field in dtype]
            )
        else:
            yield column


def _ids(ids: Iterable[Column]) -> Column:
    """Unpivot the ID columns into one (``level``, ``id``) row per level of the ad account hierarchy."""
    pairs = (
        struct(lit(level).alias("level"), id_column.alias("id"))
        for level, id_column in zip(ID_PARAMETERS, ids)
    )
    return inline(array(*pairs))
