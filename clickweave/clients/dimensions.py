"""Dimensions with one row per client. Properties are aggregated together with the other columns to avoid joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from clickweave.events.staging import has_client
from clickweave.functions.parameters import extract_parameter_value
from clickweave.keys import CLIENT_KEY
from clickweave.operators import summaries
from clickweave.operators.summaries import Measure, summarize
from clickweave.sessions.measures import conversions, first_location, latest_values
from clickweave.settings import Parameter, Settings


def client_dim(events: DataFrame, has_repeats: bool = True) -> DataFrame:
    """Build the client dimension: first and last seen times, first and last pages, and session and purchase counts."""
    return summarize(
        events.filter(has_client()),
        CLIENT_KEY,
        [*_history_measures(), *conversions(["purchase"])],
        has_repeats,
    )


def user_dim(
    events: DataFrame, settings: Settings, *extra_measures: Measure
) -> DataFrame:
    """Build ``client_dim`` with the configured conversions and properties, and the last signed-in user ID."""
    conversion_counts = conversions(settings.conversion_events)
    properties = latest_values(
        (*settings.user_properties, *settings.derived_user_properties)
    )
    last_user_id = summaries.last_non_null("last_user_id", "user_id")
    return summarize(
        events.filter(has_client()),
        CLIENT_KEY,
        [
            *_history_measures(),
            *conversion_counts,
            *properties,
            last_user_id,
            *extra_measures,
        ],
    )


def get_latest_properties(events: DataFrame, specs: Sequence[Parameter]) -> DataFrame:
    """Return the latest non-null value of each property for each client."""
    return summarize(events.filter(has_client()), CLIENT_KEY, latest_values(specs))


def has_any_property(specs: Sequence[Parameter]) -> Column:
    """Check whether the event has a non-null value for at least one of the properties."""
    not_null_checks = (extract_parameter_value(spec).isNotNull() for spec in specs)
    return reduce(lambda left, right: left | right, not_null_checks, lit(False))


def _history_measures() -> list[Measure]:
    return [
        summaries.min_value("first_seen_date", "event_date"),
        summaries.min_value("first_timestamp", "event_timestamp"),
        summaries.max_value("last_timestamp", "event_timestamp"),
        first_location(),
        summaries.last_non_null("last_page_location", "page_location"),
        summaries.first_event({"first_device_category": "device.category"}),
        summaries.last_event({"last_geo_country": "geo.country"}),
        summaries.count_distinct_values("sessions", "session_id"),
    ]
