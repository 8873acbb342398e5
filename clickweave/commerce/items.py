"""Item-level tables and metrics from e-commerce events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    posexplode,
    struct,
    when,
)

from clickweave.events.flat_tables import EVENT_COLUMNS
from clickweave.functions.columns import is_event
from clickweave.functions.measures import total
from clickweave.functions.ordering import EVENT_ORDER, last_row
from clickweave.keys import CLIENT_KEY
from clickweave.operators.lookups import with_group_totals
from clickweave.operators.repeats import deduplicate_events

ECOMMERCE_EVENTS = (
    "view_item",
    "add_to_cart",
    "begin_checkout",
    "add_payment_info",
    "purchase",
    "refund",
)

_ITEM_ORDER = (*EVENT_ORDER, "item_position")


def explode_event_items(
    events: DataFrame, event_names: Sequence[str] = ECOMMERCE_EVENTS
) -> DataFrame:
    """Deduplicate the named events and explode their ``items`` arrays into one row per element."""
    ecommerce_events = deduplicate_events(events.filter(is_event(*event_names)))
    exploded_items = ecommerce_events.select(
        "event_id",
        "event_name",
        *EVENT_COLUMNS,
        posexplode("items").alias("place", "item"),
    )
    return exploded_items.select(
        "event_id",
        (col("place") + 1).alias("item_position"),
        "event_name",
        *EVENT_COLUMNS,
        "item.*",
        (col("item.price") * col("item.quantity")).alias("item_revenue"),
    )


def compute_item_performance(items: DataFrame) -> DataFrame:
    """Compute views, cart adds, sales, refunds and share of category revenue for each item."""

    def latest_non_null(column: str) -> Column:
        return last_row(column, where=isnotnull(column), order=_ITEM_ORDER).alias(
            column
        )

    def sum_for_event(event_name: str, column: str) -> Column:
        return total(when(is_event(event_name), col(column)))

    # An event may list an item twice. The rows are still partitioned by event, so this step needs no shuffle.
    per_event = (
        items.filter(isnotnull("item_id"))
        .groupBy("event_id", "event_name", "item_id")
        .agg(
            latest_non_null("item_name"),
            latest_non_null("item_category"),
            F.sum("quantity").alias("quantity"),
            F.sum("item_revenue").alias("item_revenue"),
        )
    )
    per_item = per_event.groupBy("item_id").agg(
        *(
            F.max(column)[column].alias(column)
            for column in ("item_name", "item_category")
        ),
        count_if(is_event("view_item")).alias("views"),
        count_if(is_event("add_to_cart")).alias("cart_adds"),
        count_if(is_event("purchase")).alias("purchases"),
        sum_for_event("purchase", "quantity").alias("units"),
        sum_for_event("purchase", "item_revenue").alias("revenue"),
        sum_for_event("refund", "quantity").alias("refunded_units"),
    )
    per_item = with_group_totals(
        per_item, ["item_category"], F.sum("revenue").alias("category_revenue")
    )
    share = when(col("category_revenue") > 0, col("revenue") / col("category_revenue"))
    return per_item.withColumn("category_share", share).drop("category_revenue")


def summarize_abandoned_items(events: DataFrame) -> DataFrame:
    """Count the clients who added each item to their cart, and those who have not bought it since last adding it."""
    carts = (
        explode_event_items(events, ["add_to_cart", "purchase"])
        .dropna(subset=["user_pseudo_id", "item_id"])
        .groupBy("item_id", *CLIENT_KEY)
        .agg(
            last_row(
                "item_revenue", where=is_event("add_to_cart"), order=_ITEM_ORDER
            ).alias("added"),
            last_row(where=is_event("purchase")).alias("bought"),
        )
        .filter(isnotnull("added"))
    )
    is_abandoned = isnull("bought") | (
        col("bought") < struct(*(f"added.{column}" for column in EVENT_ORDER))
    )
    return carts.groupBy("item_id").agg(
        count("*").alias("clients"),
        count_if(is_abandoned).alias("abandoning_clients"),
        total(when(is_abandoned, col("added.item_revenue"))).alias("abandoned_value"),
    )
