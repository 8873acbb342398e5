"""Multi-touch attribution: split the credit for each purchase across the channels in its journey."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from clickweave.attribution.journeys import JOURNEY_KEY, START_COLUMN
from clickweave.functions.measures import total
from clickweave.functions.times import MICROS_PER_DAY, MICROS_PER_WEEK

# Weight given to each of the first and last touches in the position-based model.
_FIRST_LAST_TOUCH_WEIGHT = 0.4


def compute_multi_touch_attribution(visits: DataFrame, lookback_days: int) -> DataFrame:
    """Compute purchases and revenue per channel under five attribution models, from ``journey_visits``."""
    conversion_time = col(f"conversion.{START_COLUMN}")
    lookback_start = conversion_time - lookback_days * MICROS_PER_DAY
    per_channel = (
        visits.filter(col(START_COLUMN) >= lookback_start)
        .groupBy(*JOURNEY_KEY, "channel")
        .agg(
            count("*").alias("touches"),
            count_if(
                isnull("previous") | (col(f"previous.{START_COLUMN}") < lookback_start)
            ).alias("first"),
            count_if("purchased").alias("last"),
            F.sum(
                F.pow(0.5, (conversion_time - col(START_COLUMN)) / MICROS_PER_WEEK)
            ).alias("decayed"),
        )
    )

    # Window partitions stay small: each journey now has one row per channel, regardless of its visit count.
    journey_window = Window.partitionBy(*JOURNEY_KEY)
    touches = col("touches")
    total_touches = F.sum("touches").over(journey_window)
    endpoint_touches = col("first") + col("last")
    position_weight = _FIRST_LAST_TOUCH_WEIGHT * endpoint_touches + (
        1 - 2 * _FIRST_LAST_TOUCH_WEIGHT
    ) * (touches - endpoint_touches) / (total_touches - 2)
    weights = {
        "first_touch": col("first"),
        "last_touch": col("last"),
        "linear": touches / total_touches,
        "position": when(total_touches > 2, position_weight).otherwise(
            touches / total_touches
        ),
        "time_decay": col("decayed") / F.sum("decayed").over(journey_window),
    }
    weighted = per_channel.withColumns(weights).unpivot(
        ["channel", "conversion"], list(weights), "model", "weight"
    )
    return weighted.groupBy("model", "channel").agg(
        F.sum(col("weight") * col("conversion.purchase_count")).alias("purchases"),
        total(col("weight") * col("conversion.value")).alias("revenue"),
    )
