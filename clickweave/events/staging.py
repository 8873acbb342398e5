"""Stage the raw export as flattened events with client and session keys."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnotnull, length, lit

from clickweave.functions.parameters import extract_parameter_value, parameter
from clickweave.functions.urls import query_parameter, remove_query_parameters
from clickweave.keys import SESSION_KEY
from clickweave.operators.repeats import deduplicate_by_day
from clickweave.settings import DEFAULTS, Parameter, Settings, SettingsError
from clickweave.sources import files
from clickweave.sources.inputs import input_path, read_input
from clickweave.sources.schemas import WEB_EVENTS
from clickweave.sources.tables import is_committed, open_parent

URL_COLUMNS = ("page_location", "page_referrer")
_INTEGER_PARAMETERS = ("session_id", "session_number")
_TEXT_PARAMETERS = (
    *URL_COLUMNS,
    "page_title",
    "source",
    "medium",
    "campaign",
    "content",
    "term",
)

FLAT_COLUMNS = (
    "event_id",
    "event_date",
    "event_timestamp",
    "event_name",
    "property_id",
    "stream_id",
    "user_pseudo_id",
    *_INTEGER_PARAMETERS,
    "user_id",
    "client_key",
    "session_key",
    "session_partition_key",
    *_TEXT_PARAMETERS,
    "event_value_in_usd",
)
STAGED_COLUMNS = tuple(dict.fromkeys((*FLAT_COLUMNS, *WEB_EVENTS.names)))
MAIN_COLUMNS = (
    "event_id",
    "event_date",
    "event_timestamp",
    "event_name",
    *SESSION_KEY,
    "page_location",
)

STAGING_OPTIONS = (
    "excluded_url_parameters",
    "event_url_parameters",
    "anchored_url_parameters",
    "default_parameters",
)
"""The settings that determine the schema and content of staged events."""


def read_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read and flatten the raw export, duplicates included. If it is missing, fall back to committed staged events."""
    if files.exists(spark, input_path(data_dir, "web_events")) or not is_committed(
        spark, f"{data_dir}/staged_events"
    ):
        return flatten_events(read_input(spark, data_dir, "web_events"), settings)
    staged = open_parent(
        spark,
        data_dir,
        "staged_events",
        [*STAGED_COLUMNS, *settings.event_url_parameters],
    )
    events = filter_from_start_date(staged, settings)
    return (
        with_clean_urls(events, settings.excluded_url_parameters)
        if settings.excluded_url_parameters
        else events
    )


def flatten_events(raw_events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Extract common parameters into columns for events on or after the start date. This is the input to all models.

    It is a plain projection, which Spark prunes to the parameters that a model uses. Duplicates are kept because
    handling them in each model is far cheaper than deduplicating full rows.
    """
    columns = {key: parameter(key, "int_value") for key in _INTEGER_PARAMETERS}
    columns |= {key: parameter(key) for key in _TEXT_PARAMETERS}
    events = filter_from_start_date(raw_events, settings).withColumns(columns)
    events = with_url_parameters(
        events, settings.event_url_parameters, settings.anchored_url_parameters
    )
    return (
        with_clean_urls(events, settings.excluded_url_parameters)
        if settings.excluded_url_parameters
        else events
    )


def stage_events(raw_events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Deduplicate and flatten events, adding keys and default parameter columns.

    The result keeps the nested columns and is clustered by day. ``staged_with`` records a hash of the staging
    settings, and ``loaded_by`` the load type.
    """
    events = with_keys(
        flatten_events(
            deduplicate_by_day(filter_from_start_date(raw_events, settings)), settings
        )
    )
    common_specs = [
        *(Parameter(key, "int_value") for key in _INTEGER_PARAMETERS),
        *map(Parameter, _TEXT_PARAMETERS),
    ]
    custom_columns = {
        spec.column: extract_parameter_value(spec)
        for spec in settings.default_parameters
        if spec not in common_specs
    }
    _check_column_collisions(events, custom_columns)
    return events.withColumns(
        custom_columns
        | {"staged_with": lit(hash_staging_options(settings)), "loaded_by": lit("full")}
    )


def hash_staging_options(settings: Settings) -> str:
    """Return a short hash of the settings listed in ``STAGING_OPTIONS``."""
    return hashlib.sha256(settings.describe(STAGING_OPTIONS).encode()).hexdigest()[:12]


def filter_from_start_date(events: DataFrame, settings: Settings) -> DataFrame:
    """Filter to events on or after the start date, if one is configured."""
    return (
        events
        if settings.start_date is None
        else events.filter(col("event_date") >= settings.start_date)
    )


def get_latest_export_date(events: DataFrame) -> dt.date | None:
    """Return the latest ``event_date``, or None if there are no events. Only that column is scanned."""
    return events.agg(F.max("event_date")).first()[0]


def with_keys(events: DataFrame) -> DataFrame:
    """Add composite string keys for the client, the session and the session day.

    The keys use length-prefixed concatenation instead of hashing, so they cannot collide.
    """
    client_key = _build_composite_key(
        length("stream_id"),
        col("stream_id"),
        length("user_pseudo_id"),
        col("user_pseudo_id"),
    )
    session_key = _build_composite_key(client_key, col("session_id"))
    day_key = _build_composite_key(session_key, col("event_date"))
    return events.withColumns(
        {
            "client_key": client_key,
            "session_key": session_key,
            "session_partition_key": day_key,
        }
    )


def with_clean_urls(events: DataFrame, excluded_parameters: Sequence[str]) -> DataFrame:
    """Remove excluded query parameters from page and referrer URLs, keeping the originals as ``original_<column>``."""
    originals = {f"original_{column}": col(column) for column in URL_COLUMNS}
    cleaned = {
        column: remove_query_parameters(col(column), excluded_parameters)
        for column in URL_COLUMNS
    }
    return events.withColumns(originals | cleaned)


def with_url_parameters(
    events: DataFrame, names: Sequence[str], anchored: bool = False
) -> DataFrame:
    """Add a column for each named parameter of the page URL."""
    if not names:
        return events
    _check_column_collisions(events, names)
    return events.withColumns(
        {name: query_parameter(col("page_location"), name, anchored) for name in names}
    )


def has_client() -> Column:
    """Check whether the event has a client ID, meaning that the visitor consented to a cookie."""
    return isnotnull("user_pseudo_id")


def has_session() -> Column:
    """Check whether the event belongs to a session."""
    return has_client() & isnotnull("session_id")


def session_events(events: DataFrame) -> DataFrame:
    """Filter to events that belong to a session."""
    # Use dropna: from isNotNull Spark would infer extra null filters, each of which unpacks the parameter array again.
    return events.filter(has_client()).dropna(subset=["session_id"])


def _check_column_collisions(events: DataFrame, names: Iterable[str]) -> None:
    if collisions := sorted({name.lower() for name in names} & set(events.columns)):
        raise SettingsError(
            f"the parameters {collisions} would replace columns of the events"
        )


def _build_composite_key(first_part: Column, *other_parts: Column) -> Column:
    delimited_parts = [
        token for part in other_parts for token in (lit(":"), part.cast("string"))
    ]
    return concat(first_part.cast("string"), *delimited_parts)
