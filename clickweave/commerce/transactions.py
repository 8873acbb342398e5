"""Transaction ledger, accounting for duplicate events from the tracker and later refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from clickweave.functions.columns import is_event, is_non_empty
from clickweave.functions.measures import zero_if_null
from clickweave.functions.parameters import amount, parameter
from clickweave.operators.summaries import (
    count_events,
    first_event,
    sum_events,
    summarize,
)

TRANSACTION_KEY = ("stream_id", "transaction_id")


def filter_transaction_events(events: DataFrame, *event_names: str) -> DataFrame:
    """Return the named events that have a non-empty ``transaction_id``."""
    events_with_id = events.filter(is_event(*event_names)).withColumn(
        "transaction_id", parameter("transaction_id")
    )
    return events_with_id.filter(is_non_empty("transaction_id"))


def build_ledger(events: DataFrame) -> DataFrame:
    """Build one row per purchased transaction from its first purchase event, net of all refunds."""
    is_purchase = is_event("purchase")
    is_refund = is_event("refund")
    value = amount("value")
    purchase_fields = {
        column: column for column in ("event_id", "event_date", "user_pseudo_id")
    } | {"gross_value": value}
    measures = [
        first_event(purchase_fields, where=is_purchase),
        count_events("times_sent", is_purchase),
        count_events("refunds", is_refund),
        sum_events("refunded_value", when(is_refund, value)),
    ]
    return (
        summarize(
            filter_transaction_events(events, "purchase", "refund"),
            TRANSACTION_KEY,
            measures,
        )
        .filter(col("times_sent") > 0)
        .withColumn("refunded_value", zero_if_null("refunded_value"))
        .withColumn("net_value", F.round(col("gross_value") - col("refunded_value"), 6))
    )
