"""Data profiling and quality checks for the raw export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    array_size,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    unix_micros,
    when,
)

from clickweave.events.staging import has_client, has_session
from clickweave.functions.columns import is_event, is_non_empty
from clickweave.functions.times import utc_date
from clickweave.operators.repeats import distinct_events, deduplicate_events
from clickweave.settings import VALUE_TYPES
from clickweave.sources.schemas import WEB_EVENTS

_SCOPES = {"event": "event_params", "user": "user_properties"}


def build_quality_report(events: DataFrame, lookback_days: int) -> DataFrame:
    """Count rows, duplicates and events with data quality issues per property and day.

    An event is too late if it was exported after its date left the refresh window of ``lookback_days``.
    """
    keys = array_compact("event_params.key")
    issue_conditions = {
        "no_name": isnull("event_name"),
        "no_client": ~has_client(),
        "no_session": ~has_session(),
        "no_location": is_event("page_view") & ~is_non_empty("page_location"),
        "repeated_key": array_size(array_distinct(keys)) < array_size(keys),
        "too_late": _days_late() >= lookback_days,
    }
    flags = [condition.alias(name) for name, condition in issue_conditions.items()]
    row_counts = events.groupBy("event_id", "property_id", "event_date", *flags).agg(
        count("*").alias("copies")
    )
    return row_counts.groupBy("property_id", "event_date").agg(
        F.sum("copies").alias("row_count"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        *(count_if(name).alias(name) for name in issue_conditions),
    )


def compute_export_lateness(events: DataFrame) -> DataFrame:
    """Count events by property and export delay in days, with the cumulative share of events arrived."""
    delays = distinct_events(
        events, "property_id", greatest(_days_late(), lit(0)).alias("days_late")
    )
    delays = delays.groupBy("property_id", "days_late").agg(count("*").alias("events"))
    # After aggregation each property has one row per day of delay, so window partitions stay small.
    property_window = Window.partitionBy("property_id")
    event_count = F.sum("events")
    return delays.withColumn(
        "share_arrived",
        event_count.over(property_window.orderBy("days_late"))
        / event_count.over(property_window),
    )


def quarantined_events(events: DataFrame) -> DataFrame:
    """Return deduplicated events that session models cannot use, in the export schema plus a ``reason`` column."""
    reason = when(has_client(), "no_session_id").otherwise("no_client")
    return deduplicate_events(
        events.filter(~has_session()).select(*WEB_EVENTS.names, reason.alias("reason"))
    )


def build_parameter_inventory(raw_events: DataFrame) -> DataFrame:
    """Count occurrences of each parameter and user property per event name, broken down by value type."""
    # Reduce each value to a bitmask of its non-null typed fields, so that parameter values are never shuffled.
    type_bits = {value_type: 1 << index for index, value_type in enumerate(VALUE_TYPES)}

    def encode_entry(entry: Column) -> Column:
        bitmask = sum(
            entry.value[value_type].isNotNull().cast("int") * bit
            for value_type, bit in type_bits.items()
        )
        return struct(entry.key.alias("key"), bitmask.alias("slots"))

    encoded_columns = [
        transform(column, encode_entry).alias(scope)
        for scope, column in _SCOPES.items()
    ]
    events = deduplicate_events(
        raw_events.select("event_id", "event_name", "event_date", *encoded_columns)
    )
    unpivoted = events.unpivot(
        ["event_name", "event_date"], list(_SCOPES), "scope", "entries"
    )
    entries = unpivoted.withColumn("keys", col("entries.key")).select(
        "*", posexplode("entries")
    )
    key = col("col.key")
    type_mask = col("col.slots")
    return (
        entries.filter(key.isNotNull())
        .groupBy("scope", "event_name", key.alias("key"))
        .agg(
            count("*").alias("entries"),
            count_if(array_position("keys", key) == col("pos") + 1).alias("events"),
            *(
                count_if(type_mask.bitwiseAND(bit) != 0).alias(f"{value_type}s")
                for value_type, bit in type_bits.items()
            ),
            count_if(type_mask == 0).alias("empty_values"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
    )


def _days_late() -> Column:
    return datediff(utc_date(unix_micros("exported_at")), "event_date")
