"""Streaming last-touch attribution of purchases to each client's ad landings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from clickweave.events.staging import has_client
from clickweave.functions.columns import is_event
from clickweave.functions.times import MICROS_PER_DAY, epoch_day
from clickweave.keys import CLIENT_KEY
from clickweave.operators.timelines import Timelines
from clickweave.settings import Settings
from clickweave.sources.keyed_table import KeyedTable
from clickweave.sources.scratch import materialize
from clickweave.streaming.aggregates import campaign_id, is_landing
from clickweave.streaming.runner import Selection

# The event ID alone is unique. Adding client and timestamp to the key allows lookup by client and partitioning by time.
_CLIENT_EVENT = ("event_id", *CLIENT_KEY, "event_timestamp")
_PURCHASE_COLUMNS = (*_CLIENT_EVENT, "event_value_in_usd")
_LANDING_COLUMNS = (*_CLIENT_EVENT, "campaign_id")


def event_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a keyed table for purchases or landings, partitioned by the day of the event timestamp."""
    day = epoch_day(col("event_timestamp"))
    return KeyedTable(
        spark, path, _CLIENT_EVENT, part=day, time_column="event_timestamp"
    )


def purchases_and_landings(settings: Settings) -> Selection:
    """Select the input for ``PurchaseAttribution``: all purchases, plus landings that have a client."""
    columns = [
        *CLIENT_KEY,
        "event_timestamp",
        "event_value_in_usd",
        "event_name",
        campaign_id(settings),
    ]
    return Selection(
        is_event("purchase") | (has_client() & is_landing(settings)), columns
    )


@dataclass(frozen=True)
class PurchaseAttribution:
    """Attributes new purchases and re-attributes the stored purchases of clients with a new landing.

    Both tables are keyed by event, so a duplicate only overwrites its own row and event IDs need no tracking.
    """

    purchases: KeyedTable
    landings: KeyedTable
    lookback_days: int

    def __call__(self, events: DataFrame, batch: int) -> None:
        purchases = events.filter(is_event("purchase")).select(*_PURCHASE_COLUMNS)
        landings = events.filter(~is_event("purchase")).select(*_LANDING_COLUMNS)
        self.landings.upsert(landings, batch)
        if self.purchases.last_batch() >= 0 and not events.isEmpty():
            min_timestamp = events.agg(F.min("event_timestamp")).first()[0]
            affected_purchases = self.purchases.read_matching(
                landings.select(*CLIENT_KEY), since=min_timestamp
            )
            purchases = materialize(
                purchases.union(
                    affected_purchases.select(*_PURCHASE_COLUMNS)
                ).distinct(),
                "purchases",
            )
            landings = self.landings.read_matching(
                purchases.select(*CLIENT_KEY),
                since=min_timestamp - self.lookback_days * MICROS_PER_DAY,
            )
        self.purchases.upsert(
            attribute_purchases(purchases, landings, self.lookback_days), batch
        )


def attribute_purchases(
    purchases: DataFrame, landings: DataFrame, lookback_days: int
) -> DataFrame:
    """Match each purchase to its client's last landing in the lookback window, including one at the same timestamp."""
    landing = struct("event_timestamp", "event_id", "campaign_id").alias("landing")
    events = purchases.unionByName(
        landings.select(*_CLIENT_EVENT, landing), allowMissingColumns=True
    )
    events = events.withColumn("is_purchase", isnull("landing"))
    timelines = Timelines.cut(
        events, CLIENT_KEY, ("event_timestamp", "is_purchase", "event_id")
    )
    purchases_with_landing = timelines.with_neighbours(
        previous={"last_landing": "landing"}
    ).filter("is_purchase")

    micros_since_landing = col("event_timestamp") - col("last_landing.event_timestamp")
    attributed_landing = when(
        micros_since_landing <= lookback_days * MICROS_PER_DAY, col("last_landing")
    )
    return purchases_with_landing.select(
        *_PURCHASE_COLUMNS,
        attributed_landing["event_id"].alias("landing_event_id"),
        attributed_landing["campaign_id"].alias("campaign_id"),
    )
