"""Full build pipeline, from the raw export and the ad reports to the three marts."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from clickweave.ads.claims import (
    get_conversion_table_names,
    aggregate_daily_conversions,
)
from clickweave.ads.names import AdNames
from clickweave.ads.reports import (
    REPORT_BUILDERS,
    get_cost_table_names,
    get_report_input_tables,
)
from clickweave.attribution import last_touch
from clickweave.events.staging import STAGING_OPTIONS, flatten_events, stage_events
from clickweave.sessions import tables
from clickweave.sessions.mart import session_mart, with_names
from clickweave.settings import Settings
from clickweave.sources import files
from clickweave.sources.inputs import input_path, read_input
from clickweave.sources.scratch import materialize, scratch_scope
from clickweave.sources.tables import read_table, write_table

logger = logging.getLogger(__name__)

_FINGERPRINT_FILE = "_BUILT_FROM"
_MART_OPTIONS = (
    "conversions_field",
    "landing_url_parameters",
    "anchored_url_parameters",
)


class MartBuild:
    """A mart build that can be resumed after an interruption at any point.

    Once a table is fully written, it gets a fingerprint: a hash of its settings and its upstream fingerprints. An
    input's fingerprint covers all its files. A run skips tables whose fingerprint still matches and rebuilds the rest,
    so partial and stale tables are always replaced, while new cost data does not rebuild events or sessions.
    """

    def __init__(
        self, spark: SparkSession, settings: Settings, input_dir: str, output_dir: str
    ) -> None:
        """Validate the inputs and check the settings against them, without writing anything."""
        self.spark = spark
        self.settings = settings
        self.output_dir = output_dir
        input_tables = (
            get_report_input_tables(settings) if settings.maps_names else ["web_events"]
        )
        # Fingerprint the inputs before reading them, so the next run detects any file that changes afterwards.
        self._stamps = {
            table: _input_fingerprint(spark, input_path(input_dir, table))
            for table in input_tables
        }
        self.inputs = {
            table: read_input(spark, input_dir, table) for table in input_tables
        }
        # Build the mart's query plan to fail fast if the conversions field does not exist.
        session_mart(
            tables.summarize_sessions(
                flatten_events(self.inputs["web_events"], settings), settings
            ),
            settings,
        )
        self.tables: dict[str, DataFrame] = {}

    def run(self) -> dict[str, DataFrame]:
        """Bring all tables up to date and return them by name, in dependency order."""
        with scratch_scope():
            self._store_site_tables()
            if self.settings.maps_names:
                self._store_paid_tables()
            else:
                self._store("sessions_mart", lambda: self._mart, "session_start_date")
        return self.tables

    def _store_site_tables(self) -> None:
        settings = self.settings
        store = self._store
        date_col = "session_partition_date"
        store(
            "staged_events",
            lambda: stage_events(self.inputs["web_events"], settings),
            "event_date",
            arranged=True,
        )
        store(
            "session_facts",
            lambda: tables.session_facts(self._summaries.sessions, settings),
        )
        store(
            "session_dim",
            lambda: tables.session_dim(self._summaries.sessions, settings),
        )
        store(
            "session_facts_daily",
            lambda: tables.session_facts_daily(self._summaries.days),
            date_col,
        )
        store(
            "session_dim_daily",
            lambda: tables.session_dim_daily(self._summaries.days, settings),
            date_col,
        )
        store(
            "last_non_direct_daily",
            lambda: self._attributed.select(*last_touch.TABLE_COLUMNS),
            date_col,
        )

    def _store_paid_tables(self) -> None:
        report_names = AdNames.from_report(
            self.inputs["ad_report"], self.settings.latest_names_only
        )
        names = AdNames.from_table(
            self._store("ad_name_mappings", report_names.as_table)
        )
        self._store(
            "sessions_mart_mapped",
            lambda: with_names(self._mart, names),
            "session_start_date",
        )
        for level in REPORT_BUILDERS:
            self._store(
                f"{level}_report_enriched",
                partial(self._report, level, names),
                "date_day",
            )

    def _report(self, level: str, names: AdNames) -> DataFrame:
        cost = self.inputs[f"{level}_report"]
        conversions = aggregate_daily_conversions(
            [
                self.inputs[table]
                for table in get_conversion_table_names(level, self.settings)
            ],
            f"{level}_id",
        )
        return REPORT_BUILDERS[level](
            cost, conversions, self._mart, self._attributed, names, self.settings
        )

    # Intermediate results shared by several tables. Each is computed at most once, and only if a rebuild needs it.

    @cached_property
    def _summaries(self) -> tables.Summaries:
        summaries = tables.summarize_sessions_and_days(
            self.tables["staged_events"], self.settings, has_repeats=False
        )
        return tables.Summaries(
            materialize(summaries.sessions, "sessions"), summaries.days
        )

    @cached_property
    def _mart(self) -> DataFrame:
        return session_mart(self._summaries.sessions, self.settings)

    @cached_property
    def _attributed(self) -> DataFrame:
        return materialize(
            last_touch.attribute(self._summaries.days, self.settings.lookback_days),
            "attributed",
        )

    def _store(
        self,
        name: str,
        build_df: Callable[[], DataFrame],
        *partition_by: str,
        arranged: bool = False,
    ) -> DataFrame:
        upstream_tables, options = _lineage(self.settings)[name]
        hash_inputs = [
            self.settings.describe(options),
            *(self._stamps[table] for table in upstream_tables),
        ]
        fingerprint = self._stamps[name] = hashlib.sha256(
            "\n".join(hash_inputs).encode()
        ).hexdigest()

        path = f"{self.output_dir}/{name}"
        fingerprint_path = f"{path}/{_FINGERPRINT_FILE}"
        stored_fingerprint = files.read_text(self.spark, fingerprint_path)
        if stored_fingerprint == fingerprint and not self.settings.full_refresh:
            logger.info("%s is up to date", name)
            self.tables[name] = read_table(self.spark, path)
        else:
            logger.info("building %s", name)
            if stored_fingerprint:
                files.write_text(self.spark, fingerprint_path, "")
            self.tables[name] = write_table(build_df(), path, partition_by, arranged)
            files.write_text(self.spark, fingerprint_path, fingerprint)
        return self.tables[name]


def _input_fingerprint(spark: SparkSession, path: str) -> str:
    return files.fingerprint(spark, path) if files.exists(spark, path) else "missing"


def _lineage(settings: Settings) -> dict[str, tuple[Sequence[str], Sequence[str]]]:
    """Map each table to its upstream tables and the additional settings it depends on."""
    staged_tables = ["staged_events"]
    session_tables = ["session_facts", "session_dim"]
    site_tables = ["sessions_mart_mapped", "last_non_direct_daily"]
    return {
        "staged_events": (["web_events"], ["start_date", *STAGING_OPTIONS]),
        "session_facts": (staged_tables, ["conversion_events"]),
        "session_dim": (staged_tables, ["derived_session_properties"]),
        "session_facts_daily": (staged_tables, []),
        "session_dim_daily": (staged_tables, ["derived_session_properties"]),
        "last_non_direct_daily": (staged_tables, ["lookback_days"]),
        "sessions_mart": (session_tables, _MART_OPTIONS),
        "ad_name_mappings": (["ad_report"], ["latest_names_only"]),
        "sessions_mart_mapped": ([*session_tables, "ad_name_mappings"], _MART_OPTIONS),
        "ad_report_enriched": (
            [*site_tables, *get_cost_table_names("ad", settings)],
            ["excluded_hosts"],
        ),
        "campaign_report_enriched": (
            [*site_tables, *get_cost_table_names("campaign", settings)],
            ["excluded_hosts", "keep_site_only_campaign_days"],
        ),
    }
