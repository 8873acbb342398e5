"""One flat table per event type, with its parameters as typed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    size,
    split,
)

from clickweave.functions.columns import is_event, named
from clickweave.functions.parameters import extract_parameter_value
from clickweave.functions.urls import query_string
from clickweave.keys import SESSION_KEY
from clickweave.operators.repeats import distinct_events
from clickweave.settings import DEFAULTS, Amount, Parameter, Settings, SettingsError
from clickweave.sources.scratch import materialize

EVENT_COLUMNS = ("event_date", "event_timestamp", *SESSION_KEY)

# Parameters that the tracker sends automatically with these events.
_STANDARD_PARAMETERS = {
    "page_view": (Parameter("entrances", "int_value"),),
    "purchase": (
        Parameter("transaction_id"),
        Parameter("currency"),
        Parameter("coupon"),
        Amount("value"),
        Amount("tax"),
        Amount("shipping"),
    ),
}


def build_event_table(
    events: DataFrame,
    event_name: str,
    settings: Settings = DEFAULTS,
    before: Sequence[Column | str] = (),
    after: Sequence[Column | str] = (),
) -> DataFrame:
    """Build a deduplicated flat table for one event type.

    Its standard, default and event-specific parameters are placed between the ``before`` and ``after`` columns.
    """
    parameter_columns = [
        extract_parameter_value(spec).alias(spec.column)
        for spec in _get_event_parameters(event_name, settings)
    ]
    return _require_unique_columns(
        distinct_events(
            events.filter(is_event(event_name)),
            *EVENT_COLUMNS,
            *before,
            *parameter_columns,
            *after,
        ),
        event_name,
    )


def page_views(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the flat table of page views."""
    return build_event_table(
        events,
        "page_view",
        settings,
        before=["page_location", "page_referrer", "page_title"],
    )


def purchases(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the flat table of purchases. A transaction resent as a new event is not deduplicated."""
    quantities = coalesce("items.quantity", array())
    total_quantity = aggregate(
        array_compact(quantities), lit(0).cast("long"), lambda acc, x: acc + x
    )
    basket_columns = [
        size(quantities).cast("long").alias("item_lines"),
        total_quantity.alias("total_quantity"),
    ]
    return build_event_table(
        events, "purchase", settings, after=["event_value_in_usd", *basket_columns]
    )


def build_event_tables(
    events: DataFrame, event_names: Sequence[str], settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Build a flat table for each event name in a single scan of the events."""
    specs_by_event = {
        name: _get_event_parameters(name, settings) for name in event_names
    }
    distinct_specs = dict.fromkeys(
        spec for event_specs in specs_by_event.values() for spec in event_specs
    )
    aliases = {spec: f"_parameter_{index}" for index, spec in enumerate(distinct_specs)}
    parameter_columns = [
        extract_parameter_value(spec).alias(alias) for spec, alias in aliases.items()
    ]
    selected_events = distinct_events(
        events.filter(is_event(*event_names)),
        "event_name",
        *EVENT_COLUMNS,
        *parameter_columns,
    )
    selected_events = materialize(
        selected_events.sortWithinPartitions("event_name"), "listed-events"
    )

    def select_event_table(name: str) -> DataFrame:
        event_parameters = [
            named(aliases[spec]).alias(spec.column) for spec in specs_by_event[name]
        ]
        return _require_unique_columns(
            selected_events.filter(is_event(name)).select(
                "event_id", "event_name", *EVENT_COLUMNS, *event_parameters
            ),
            name,
        )

    return {name: select_event_table(name) for name in event_names}


def explode_query_parameters(events: DataFrame) -> DataFrame:
    """Return one row per non-empty query string segment in each event's page URL, without URL-decoding."""
    url = col("page_location")
    queries = distinct_events(
        events.filter(url.contains("?")), query_string(url).alias("query")
    )
    segments = queries.select(
        "event_id",
        posexplode(array_remove(split("query", "&"), "")).alias("place", "piece"),
    )
    name_and_value = split("piece", "=", 2)
    return segments.select(
        "event_id",
        (col("place") + 1).alias("position"),
        get(name_and_value, 0).alias("param"),
        get(name_and_value, 1).alias("value"),
    )


def _get_event_parameters(
    event_name: str, settings: Settings
) -> list[Parameter | Amount]:
    event_specs = settings.event_parameters.get(event_name, ())
    return list(
        dict.fromkeys(
            (
                *_STANDARD_PARAMETERS.get(event_name, ()),
                *settings.default_parameters,
                *event_specs,
            )
        )
    )


def _require_unique_columns(table: DataFrame, event_name: str) -> DataFrame:
    columns = [column.lower() for column in table.columns]
    if duplicates := sorted(
        {column for column in columns if columns.count(column) > 1}
    ):
        raise SettingsError(
            f"the table of {event_name!r} would have the columns {duplicates} twice; rename the parameters"
        )
    return table
