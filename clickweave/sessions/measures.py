"""Measures for sessions and session days. Only the columns needed by a model's selected measures are read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from clickweave.events.staging import has_client
from clickweave.functions.columns import is_event
from clickweave.functions.parameters import extract_parameter_value
from clickweave.functions.traffic import DIRECT_MEDIUM, DIRECT_SOURCE
from clickweave.keys import SESSION_KEY, SESSION_DAY_KEY
from clickweave.operators.summaries import (
    Measure,
    count_events,
    first_event,
    first_non_null,
    max_value,
    last_non_null,
    min_value,
    sum_events,
    summarize,
    summarize_by_grains,
)
from clickweave.settings import Parameter

# The tracker sends these automatically at session start, often without a URL.
OPENING_EVENTS = ("first_visit", "session_start")

_OPENING_FIELDS = {
    "landing_page": "page_location",
    "device_category": "device.category",
    "device_browser": "device.browser",
    "geo_country": "geo.country",
    "geo_city": "geo.city",
}


def aggregate_by_session(
    events: DataFrame, *measures: Measure, has_repeats: bool = True
) -> DataFrame:
    """Aggregate events to one row per session, across all days it spans."""
    return _filter_valid_sessions(
        summarize(
            _client_events(events),
            SESSION_KEY,
            [*measures, _has_session()],
            has_repeats,
        )
    )


def aggregate_by_session_day(
    events: DataFrame, *measures: Measure, has_repeats: bool = True
) -> DataFrame:
    """Aggregate events to one row per session and export date on which it has events."""
    return _filter_valid_sessions(
        summarize(
            _client_events(events),
            SESSION_DAY_KEY,
            [*measures, _has_session()],
            has_repeats,
        )
    )


def aggregate_by_session_and_day(
    events: DataFrame, *measures: Measure, has_repeats: bool = True
) -> list[DataFrame]:
    """Compute ``aggregate_by_session`` and ``aggregate_by_session_day`` in a single pass over the events."""
    summaries = summarize_by_grains(
        _client_events(events),
        [SESSION_KEY, SESSION_DAY_KEY],
        [*measures, _has_session()],
        has_repeats,
    )
    return [_filter_valid_sessions(summary) for summary in summaries]


def start() -> list[Measure]:
    """Take the minimum session number, event date and event timestamp, each computed independently."""
    return [
        min_value("session_number", "session_number"),
        min_value("session_start_date", "event_date"),
        min_value("session_start_timestamp", "event_timestamp"),
    ]


def day_start() -> Measure:
    """Take the earliest event timestamp of a session day."""
    return min_value("session_partition_timestamp", "event_timestamp")


def page_views() -> Measure:
    """Count page view events as ``count_pageviews``."""
    return count_events("count_pageviews", is_event("page_view"))


def conversions(event_names: Sequence[str]) -> list[Measure]:
    """Count each of the given events as ``<event>_count``."""
    return [count_events(f"{name}_count", is_event(name)) for name in event_names]


def event_value() -> Measure:
    """Sum the value of all events, regardless of name, as ``sum_event_value_in_usd``."""
    return sum_events("sum_event_value_in_usd", "event_value_in_usd")


def sales() -> list[Measure]:
    """Return the ``purchase_count`` and ``sum_event_value_in_usd`` measures."""
    return [*conversions(["purchase"]), event_value()]


def opening(*columns: str) -> Measure:
    """Take the given page, device and geo columns from the first event, even if they are null."""
    return first_event({column: _OPENING_FIELDS[column] for column in columns})


def traffic_source(*extra_tags: str) -> Measure:
    """Take ``session_source``, ``session_medium`` and any extra tags from the first event with a non-null source."""
    return first_event(
        {f"session_{tag}": tag for tag in ("source", "medium", *extra_tags)},
        where=isnotnull("source"),
        otherwise={"session_source": DIRECT_SOURCE, "session_medium": DIRECT_MEDIUM},
    )


def landing_location() -> Measure:
    """Take the first interaction URL as ``landing_page_location``, so untagged start events do not mask ad tags."""
    condition = is_interaction() & isnotnull("page_location")
    return first_event({"landing_page_location": "page_location"}, condition)


def first_location() -> Measure:
    """Take the first non-null URL of any event as ``first_page_location``, the landing page of a session day."""
    return first_non_null("first_page_location", "page_location")


def latest_values(specs: Sequence[Parameter]) -> list[Measure]:
    """Take the latest non-null value of each event parameter or user property."""
    return [last_non_null(spec.column, extract_parameter_value(spec)) for spec in specs]


def is_interaction() -> Column:
    """Return a predicate matching events with a non-null name, excluding automatic session-start events."""
    return ~is_event(*OPENING_EVENTS)


def _client_events(events: DataFrame) -> DataFrame:
    return events.filter(has_client()).withColumn(
        "session_partition_date", col("event_date")
    )


def _has_session() -> Measure:
    """Flag groups with a session ID, to drop the few others later. Filtering at the scan would parse events twice."""
    return max_value("_has_session", isnotnull("session_id"))


def _filter_valid_sessions(summary: DataFrame) -> DataFrame:
    return summary.filter("_has_session").drop("_has_session")
