"""Control totals for reconciling loaded tables with their sources."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count_distinct, isnotnull, lit

from clickweave.functions.measures import total
from clickweave.keys import CLIENT_KEY
from clickweave.operators.lookups import null_safe_join
from clickweave.sessions.acquisition import events_per_source
from clickweave.sessions.channels import category_per_source
from clickweave.sources.tables import read_table


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    count = F.count("*").alias("row_count")
    return reduce(
        DataFrame.union,
        (df.agg(lit(name).alias("table_name"), count) for name, df in tables.items()),
    )


def day_counts(events: DataFrame) -> DataFrame:
    """Return daily event counts, array element counts and timestamp ranges, reading only one field per array."""
    return events.groupBy("event_date").agg(
        F.count("*").alias("events"),
        total(array_size("event_params.key")).alias("param_entries"),
        total(array_size("user_properties.key")).alias("property_entries"),
        total(array_size("items.quantity")).alias("item_entries"),
        F.min("event_timestamp").alias("first_timestamp"),
        F.max("event_timestamp").alias("last_timestamp"),
    )


def property_day_counts(combined_export: DataFrame) -> DataFrame:
    """Count rows, distinct events and distinct clients per property and day."""
    return combined_export.groupBy("property_id", "event_date").agg(
        F.count("*").alias("row_count"),
        count_distinct("event_id").alias("events"),
        count_distinct(*CLIENT_KEY).alias("clients"),
    )


def property_day_loads(events: DataFrame) -> DataFrame:
    """Count events, distinct clients and array elements per property, day and load type (``loaded_by``)."""
    return events.groupBy("property_id", "event_date", "loaded_by").agg(
        F.count("*").alias("events"),
        count_distinct(*CLIENT_KEY).alias("clients"),
        total(array_size("event_params.key")).alias("param_entries"),
        total(array_size("items.quantity")).alias("item_entries"),
    )


def client_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored clients with their event, session day and page view counts."""
    table_names = ("client_dim", "staged_events", "session_facts_daily")
    clients, events, session_days = (
        read_table(spark, f"{folder}/{name}") for name in table_names
    )
    events = events.groupBy(*CLIENT_KEY).agg(F.count("*").alias("events"))
    session_days = session_days.groupBy(*CLIENT_KEY).agg(
        F.count("*").alias("session_days"), F.sum("count_pageviews").alias("page_views")
    )
    client_totals = clients.join(events, list(CLIENT_KEY), "left").join(
        session_days, list(CLIENT_KEY), "left"
    )
    return client_totals.fillna(0, ["events", "session_days", "page_views"])


def category_coverage(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each traffic source with its event count, whether it is in the lookup table, and its category."""
    category_lookup = category_per_source(categories).withColumn("listed", lit(True))
    joined = null_safe_join(events_per_source(events), category_lookup, ["source"])
    return joined.select(
        "source", "events", isnotnull("listed").alias("listed"), "source_category"
    )
