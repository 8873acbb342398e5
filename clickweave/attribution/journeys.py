"""Customer journeys: each client's session days in chronological order, split after each purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    row_number,
    sort_array,
    struct,
    when,
)

from clickweave.functions.measures import total
from clickweave.keys import CLIENT_KEY
from clickweave.operators.timelines import Timelines
from clickweave.sessions import measures
from clickweave.sessions.channels import Channels

START_COLUMN = "session_partition_timestamp"
JOURNEY_KEY = (*CLIENT_KEY, "conversion")

_ORDER_COLUMNS = (START_COLUMN, "session_id", "session_partition_date")
_SEPARATOR = " > "


def build_visit_timelines(events: DataFrame, channels: Channels) -> Timelines:
    """Build an ordered timeline of each client's session days, with their ``channel`` and a ``purchased`` flag."""
    session_days = measures.aggregate_by_session_day(
        events, measures.day_start(), measures.traffic_source(), *measures.sales()
    )
    has_purchase = (col("purchase_count") > 0).alias("purchased")
    sale = struct(
        *_ORDER_COLUMNS, "purchase_count", col("sum_event_value_in_usd").alias("value")
    )
    visits = channels.assign(session_days).select(
        *CLIENT_KEY,
        *_ORDER_COLUMNS,
        "channel",
        has_purchase,
        struct(START_COLUMN, "channel", has_purchase).alias("visit"),
        when(has_purchase, sale).alias("sale"),
    )
    return Timelines.cut(visits, CLIENT_KEY, _ORDER_COLUMNS)


def journey_visits(timelines: Timelines) -> DataFrame:
    """Assign each visit to a journey and link it to the preceding visit.

    ``conversion`` is the sale that ends the journey and identifies it. It is null if the client's last journey has
    not converted yet. ``previous`` is the preceding visit in the same journey, or null for the journey's first visit.
    """
    visits = timelines.with_neighbours(
        previous={"previous": "visit"}, following={"next_sale": "sale"}
    )
    return visits.withColumns(
        {
            "conversion": coalesce("sale", "next_sale"),
            "previous": when(~col("previous.purchased"), col("previous")),
        }
    )


def is_channel_transition() -> Column:
    """Return whether a visit starts its journey or has a different channel from the previous visit."""
    return ~col("channel").eqNullSafe(col("previous.channel"))


def conversion_paths(timelines: Timelines, piece_length: int = 4096) -> DataFrame:
    """Aggregate journeys, conversions and revenue by channel path.

    Paths are built in chunks of up to ``piece_length`` visits and then concatenated. For a very long journey, a
    single task therefore collects only the partial path strings instead of every visit.
    """
    chunks = (
        journey_visits(timelines)
        .withColumn("piece", floor(row_number().over(timelines.window) / piece_length))
        .filter(is_channel_transition())
        .withColumn("position", struct(*_ORDER_COLUMNS))
        .groupBy(*timelines.slice_keys, "piece", "conversion")
        .agg(
            F.min("position").alias("position"),
            _concat_by_position("channel").alias("text"),
        )
    )
    journeys = chunks.groupBy(*JOURNEY_KEY).agg(
        _concat_by_position("text").alias("path")
    )
    return journeys.groupBy("path").agg(
        count("*").alias("journeys"),
        count("conversion").alias("conversions"),
        total("conversion.value").alias("revenue"),
    )


def _concat_by_position(column: str) -> Column:
    return array_join(
        sort_array(collect_list(struct("position", column)))[column], _SEPARATOR
    )
