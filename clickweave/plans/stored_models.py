"""Build individual models from their materialized parent tables, without reading the raw export."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickweave.clients.dimensions import client_dim
from clickweave.events.staging import STAGED_COLUMNS
from clickweave.keys import SESSION_KEY
from clickweave.sessions import measures, tables
from clickweave.sessions.mart import session_mart
from clickweave.settings import DEFAULTS, Settings, SettingsError
from clickweave.sources.tables import open_parent, write_table

ParentReader = Callable[[str, Sequence[str]], DataFrame]


def build_model(
    spark: SparkSession, output_dir: str, name: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write one of ``MODELS`` alongside its parents. Fail before writing if a parent is missing or lacks a column."""
    if name not in MODELS:
        raise SettingsError(f"{name!r} is none of the models {list(MODELS)}")
    build, partition_by = MODELS[name]
    return write_table(
        build(partial(open_parent, spark, output_dir), settings),
        f"{output_dir}/{name}",
        partition_by,
    )


def _events(parents: ParentReader) -> DataFrame:
    return parents("staged_events", STAGED_COLUMNS)


def _session_facts(parents: ParentReader, settings: Settings) -> DataFrame:
    return tables.session_facts(
        tables.summarize_sessions(_events(parents), settings, has_repeats=False),
        settings,
    )


def _session_dim(parents: ParentReader, settings: Settings) -> DataFrame:
    return tables.session_dim(
        tables.summarize_sessions(_events(parents), settings, facts=False), settings
    )


def _session_facts_daily(parents: ParentReader, settings: Settings) -> DataFrame:
    return tables.session_facts_daily(
        tables.summarize_session_days(_events(parents), settings, has_repeats=False)
    )


def _client_dim(parents: ParentReader, settings: Settings) -> DataFrame:
    return client_dim(_events(parents), has_repeats=False)


def _sessions_mart(parents: ParentReader, settings: Settings) -> DataFrame:
    facts = parents(
        "session_facts",
        [*SESSION_KEY, *tables.START_COLUMNS, *tables.fact_columns(settings)],
    )
    dim = parents(
        "session_dim", [*SESSION_KEY, *tables.attribute_columns(settings)]
    ).drop(*tables.START_COLUMNS)
    landing_pages = measures.aggregate_by_session(
        _events(parents), measures.landing_location()
    )
    return session_mart(
        facts.join(dim, list(SESSION_KEY), "left").join(
            landing_pages, list(SESSION_KEY), "left"
        ),
        settings,
    )


MODELS = {
    "session_facts": (_session_facts, []),
    "session_dim": (_session_dim, []),
    "session_facts_daily": (_session_facts_daily, ["session_partition_date"]),
    "client_dim": (_client_dim, []),
    "sessions_mart": (_sessions_mart, ["session_start_date"]),
}
"""Maps each model name to its builder function and partition columns."""
