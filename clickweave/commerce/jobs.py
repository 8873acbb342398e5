"""E-commerce jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.commerce import items
from clickweave.commerce.baskets import compute_item_pair_lift
from clickweave.commerce.funnel import build_funnel
from clickweave.commerce.transactions import build_ledger
from clickweave.events.staging import read_events
from clickweave.settings import DEFAULTS, Settings


def event_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per item in each e-commerce event, from product view to refund."""
    return items.explode_event_items(read_events(spark, data_dir, settings))


def item_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report views, cart adds, units, revenue, refunds and share of category revenue for each item."""
    return items.compute_item_performance(event_items(spark, data_dir, settings))


def abandoned_cart_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report cart abandonment counts and abandoned value for each item."""
    return items.summarize_abandoned_items(read_events(spark, data_dir, settings))


def items_bought_together(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the pairs of items bought in the same transaction, with their lift."""
    return compute_item_pair_lift(read_events(spark, data_dir, settings))


def transaction_ledger(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per transaction, with purchases deduplicated and refunds deducted."""
    return build_ledger(read_events(spark, data_dir, settings))


def purchase_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the sessions that reach each step from product view to purchase, in order, by device category."""
    return build_funnel(read_events(spark, data_dir, settings))
