"""Cost efficiency and return on ad spend for campaigns and ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    grouping,
    isnotnull,
    row_number,
    trunc,
    when,
)

from clickweave.ads.site_results import CAMPAIGN_DAY_KEY
from clickweave.functions.columns import is_non_empty
from clickweave.functions.measures import safe_divide, total
from clickweave.functions.ordering import first_row
from clickweave.functions.times import MICROS_PER_DAY, week_start
from clickweave.functions.traffic import report_platform
from clickweave.keys import CLIENT_KEY, SESSION_KEY
from clickweave.operators.lookups import null_safe_join
from clickweave.sources.scratch import materialize


def compute_weekly_efficiency(
    cost: DataFrame, last_non_direct_rollup: DataFrame
) -> DataFrame:
    """Compute weekly totals and efficiency ratios by campaign, by platform and overall."""
    cost_aggregates = [
        total(measure).alias(measure) for measure in ("clicks", "impressions", "spend")
    ]
    daily = cost.filter(isnotnull("campaign_id")).withColumn(
        "platform", report_platform(col("platform"))
    )
    daily = daily.groupBy(*CAMPAIGN_DAY_KEY, "platform").agg(*cost_aggregates)
    daily = null_safe_join(daily, last_non_direct_rollup, CAMPAIGN_DAY_KEY).withColumn(
        "week_start", week_start("date_day")
    )

    keys = ("week_start", "platform", "campaign_id")
    level = when(grouping("platform") == 1, "all").when(
        grouping("campaign_id") == 1, "platform"
    )
    weekly = daily.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.otherwise("campaign").alias("level"),
        *cost_aggregates,
        total("last_non_direct_conversions").alias("purchases"),
        total("last_non_direct_revenue").alias("revenue"),
    )
    return weekly.select(
        *("week_start", "level", "platform", "campaign_id"),
        *("clicks", "impressions", "spend", "purchases", "revenue"),
        safe_divide("clicks", "impressions").alias("click_rate"),
        safe_divide("spend", "clicks").alias("cost_per_click"),
        safe_divide("spend", "purchases").alias("cost_per_purchase"),
        safe_divide("revenue", "spend").alias("return_on_spend"),
    )


def get_top_ads(ad_cost: DataFrame, mart: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` ads per month and platform, ranked by the purchases in their sessions."""
    ad_spend = (
        ad_cost.filter(isnotnull("ad_id"))
        .groupBy(trunc("date_day", "month").alias("month_start"), "platform", "ad_id")
        .agg(total("spend").alias("spend"))
    )
    session_totals = mart.groupBy(
        trunc("session_start_date", "month").alias("month_start"),
        col("session_ad_id").alias("ad_id"),
    ).agg(
        count("*").alias("sessions"),
        F.sum("purchase_count").alias("purchases"),
        total("sum_event_value_in_usd").alias("revenue"),
    )
    # Spark also applies the window group limit before the shuffle, so each task emits only its local top ads.
    rank_window = Window.partitionBy("month_start", "platform").orderBy(
        desc("purchases"), desc("sessions"), "ad_id"
    )
    return (
        ad_spend.join(session_totals, ["ad_id", "month_start"])
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "month_start",
            "platform",
            "position",
            "ad_id",
            "spend",
            "sessions",
            "purchases",
            "revenue",
        )
    )


def compute_acquisition_value(
    cost: DataFrame, mart: DataFrame, horizons: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Compare each campaign's spend with the revenue from the clients it acquired.

    A client is attributed to the campaign of their first-ever session. ``revenue_<n>d`` covers the sessions that
    start within ``n`` days of that session.
    """
    start_col = "session_start_timestamp"
    value_col = "sum_event_value_in_usd"
    columns = (
        "session_number",
        "session_utm_id",
        "purchase_count",
        start_col,
        value_col,
    )
    sessions = materialize(mart.select(*SESSION_KEY, *columns), "sessions")

    first_session = first_row(
        "session_number", "session_utm_id", order=(start_col, "session_id")
    )
    acquired_clients = (
        sessions.groupBy(*CLIENT_KEY)
        .agg(
            first_session.alias("first"),
            (F.max("purchase_count") > 0).alias("is_buyer"),
        )
        .filter(
            (col("first.session_number") == 1) & is_non_empty("first.session_utm_id")
        )
    )
    # Sessions with null revenue can be dropped, except for the first session, which is used to count each client once.
    relevant_sessions = sessions.filter(
        isnotnull(value_col)
        | ((col("session_number") == 1) & is_non_empty("session_utm_id"))
    )
    is_first = col("session_id") == col("first.session_id")
    elapsed_micros = col(start_col) - col(f"first.{start_col}")
    campaigns = (
        null_safe_join(relevant_sessions, acquired_clients, CLIENT_KEY, "inner")
        .groupBy(col("first.session_utm_id").alias("campaign_id"))
        .agg(
            count_if(is_first).alias("clients"),
            count_if(is_first & col("is_buyer")).alias("buyers"),
            *(
                total(
                    when(elapsed_micros < days * MICROS_PER_DAY, col(value_col))
                ).alias(f"revenue_{days}d")
                for days in horizons
            ),
            total(value_col).alias("revenue_all"),
        )
    )
    spend = cost.groupBy("campaign_id").agg(total("spend").alias("spend"))
    return campaigns.join(spend, "campaign_id", "left").withColumn(
        "cost_per_client", col("spend") / col("clients")
    )
