"""Estimate each platform's incremental revenue from markets where its spend was paused.

Paused markets are assumed to follow the same trend as control markets, which have no pauses. The revenue and spend
shortfall against that counterfactual is the effect of the pause. This is a difference-in-differences estimate,
computed with ratios so that it is independent of market size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from clickweave.functions.measures import HALF_CENT, zero_if_null, safe_divide, total
from clickweave.operators.lookups import null_safe_join

_PERIOD_COLUMNS = ("first_day", "last_day")


def estimate_pause_lift(
    pauses: DataFrame,
    sales: DataFrame,
    spend: DataFrame,
    pre_period_days: int = 14,
    washout_days: int = 7,
) -> DataFrame:
    """Estimate the revenue lost and spend saved by each platform's pauses, and the ratio of the two.

    Compares the ``pre_period_days`` before a pause with the pause itself, excluding the first ``washout_days``, when
    earlier ads still have an effect. A pause is skipped if it has no days after the washout, or if the control markets
    had no revenue or no spend in the pre-period.
    """
    days_since_start = datediff("date_day", "first_day")
    is_before = days_since_start.between(-pre_period_days, -1)
    is_during = (days_since_start >= washout_days) & (
        col("date_day") <= col("last_day")
    )
    control_markets = (
        sales.select("market_id").distinct().join(pauses, "market_id", "left_anti")
    )
    pauses = pauses.filter(datediff("last_day", "first_day") >= washout_days)

    def sum_by_period(prefix: str) -> list[Column]:
        periods = {"before": is_before, "during": is_during}
        return [
            total(when(in_period, col("amount"))).alias(f"{prefix}_{name}")
            for name, in_period in periods.items()
        ]

    def compute_shortfalls(
        amounts: DataFrame, output_col: str, *keys: str
    ) -> DataFrame:
        treated = (
            null_safe_join(amounts, pauses, ["market_id", *keys], "inner")
            .groupBy("market_id")
            .agg(*sum_by_period("own"))
        )
        # Pre-aggregate the controls by day, then once per distinct period, even if several pauses share it.
        daily = null_safe_join(
            amounts, control_markets, ["market_id"], "left_semi"
        ).groupBy("date_day", *keys)
        last_day = least("last_day", lit(amounts.agg(F.max("date_day")).first()[0]))
        days = sequence(
            date_sub("first_day", pre_period_days), greatest("first_day", last_day)
        )
        periods = (
            pauses.select(*_PERIOD_COLUMNS, *keys)
            .distinct()
            .withColumn("date_day", explode(days))
        )
        controls = periods.join(
            daily.agg(F.sum("amount").alias("amount")), ["date_day", *keys]
        )
        controls = (
            controls.groupBy(*_PERIOD_COLUMNS, *keys)
            .agg(*sum_by_period("control"))
            .filter(col("control_before") > HALF_CENT)
        )

        counterfactual = (
            zero_if_null("own_before") * col("control_during") / col("control_before")
        )
        joined = null_safe_join(
            pauses, controls, [*_PERIOD_COLUMNS, *keys], "inner"
        ).join(treated, "market_id", "left")
        return joined.select(
            "market_id",
            "platform",
            (counterfactual - zero_if_null("own_during")).alias(output_col),
        )

    lost_revenue = compute_shortfalls(
        sales.withColumnRenamed("revenue", "amount"), "lost_revenue"
    )
    saved_spend = compute_shortfalls(
        spend.withColumnRenamed("spend", "amount"), "saved_spend", "platform"
    )
    sums = (F.sum(name).alias(name) for name in ("lost_revenue", "saved_spend"))
    platforms = (
        lost_revenue.join(saved_spend, ["market_id", "platform"])
        .groupBy("platform")
        .agg(count("*").alias("pauses"), *sums)
    )
    return platforms.withColumn(
        "return_on_spend", safe_divide("lost_revenue", "saved_spend")
    )
