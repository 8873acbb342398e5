"""Data quality checks that reconcile cost reports with each other and with site traffic."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile,
    struct,
    translate,
    trunc,
    unix_date,
    when,
)

from clickweave.ads.names import ID_PARAMETERS, AdNames
from clickweave.ads.site_results import CAMPAIGN_DAY_KEY
from clickweave.functions.columns import is_non_empty
from clickweave.functions.measures import to_cents, zero_if_null, safe_divide, total
from clickweave.functions.urls import is_parameter_suffix_match
from clickweave.operators.lookups import null_safe_join
from clickweave.sessions.mart import landing_url

PAID_MEDIA = ("cpc", "ppc", "paid_social", "banner")


def find_unmatched_campaign_days(cost: DataFrame, mart: DataFrame) -> DataFrame:
    """Return the campaign days that appear in either the cost report or the session mart, but not both."""
    paid = cost.select(
        *CAMPAIGN_DAY_KEY,
        zero_if_null("clicks").alias("clicks"),
        zero_if_null("spend").alias("spend"),
    )
    site = mart.select(
        col("session_start_date").alias("date_day"),
        col("session_utm_id").alias("campaign_id"),
        "sessions",
        col("purchase_count").alias("purchases"),
        zero_if_null("sum_event_value_in_usd").alias("revenue"),
    )
    measures = ("clicks", "spend", "sessions", "purchases", "revenue")
    daily = (
        paid.unionByName(site, allowMissingColumns=True)
        .filter(is_non_empty("campaign_id"))
        .groupBy(*CAMPAIGN_DAY_KEY)
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
    )
    has_cost = isnotnull("clicks")
    has_sessions = isnotnull("sessions")
    # After aggregation there is one row per campaign and day, so window partition size is bounded by the date range.
    daily = daily.withColumn(
        "known_campaign", bool_or(has_cost).over(Window.partitionBy("campaign_id"))
    )
    side = when(has_cost, "paid_only").otherwise("site_only")
    return daily.filter(has_cost != has_sessions).select(
        *CAMPAIGN_DAY_KEY, side.alias("side"), "known_campaign", *measures
    )


def compare_platform_conversions(
    platform_conversions: DataFrame, last_non_direct_rollup: DataFrame
) -> DataFrame:
    """Compare platform-reported conversions with site-attributed purchases per campaign and month.

    The comparison is monthly because the platform and the site assign conversions to different dates.
    """
    measures = {
        "claimed_conversions": "platform_conversions",
        "claimed_value": "platform_conversions_value",
        "site_purchases": "last_non_direct_conversions",
        "site_revenue": "last_non_direct_revenue",
    }
    return (
        platform_conversions.unionByName(
            last_non_direct_rollup, allowMissingColumns=True
        )
        .groupBy(trunc("date_day", "month").alias("month_start"), "campaign_id")
        .agg(
            *(total(column).alias(name) for name, column in measures.items()),
            count("platforms").alias("claims"),
        )
        .filter(col("claims") > 0)
        .drop("claims")
        .withColumn(
            "claimed_per_purchase", safe_divide("claimed_conversions", "site_purchases")
        )
    )


def reconcile_spend(ad_cost: DataFrame, campaign_cost: DataFrame) -> DataFrame:
    """Reconcile spend and clicks between the ad-level and campaign-level reports per campaign and day.

    Spend is converted to whole cents so the comparison is exact.
    """
    keys = ("date_day", "platform", "campaign_id")

    def select_measures(report: DataFrame, level: str) -> DataFrame:
        spend = zero_if_null(to_cents("spend"))
        clicks = zero_if_null("clicks")
        return report.select(
            *keys, spend.alias(f"{level}_cents"), clicks.alias(f"{level}_clicks")
        )

    combined = select_measures(ad_cost, "ad").unionByName(
        select_measures(campaign_cost, "campaign"), allowMissingColumns=True
    )
    totals = combined.groupBy(*keys).agg(
        *(
            F.sum(column).alias(column)
            for column in combined.columns
            if column not in keys
        )
    )
    gap_cents = zero_if_null("campaign_cents") - zero_if_null("ad_cents")
    status = (
        when(isnull("campaign_cents"), "ads_only")
        .when(isnull("ad_cents"), "campaign_only")
        .when((gap_cents == 0) & (col("ad_clicks") == col("campaign_clicks")), "match")
        .otherwise("mismatch")
    )
    return totals.withColumns({"gap_cents": gap_cents, "status": status}).select(
        *keys,
        "ad_cents",
        "campaign_cents",
        "gap_cents",
        "ad_clicks",
        "campaign_clicks",
        "status",
    )


def audit_tracking_parameters(mart: DataFrame, names: AdNames) -> DataFrame:
    """Count paid sessions and their purchases by source, tracking parameter and validation status."""
    medium = translate("session_medium", string.ascii_uppercase, string.ascii_lowercase)
    checks = array(
        *(
            _validate_tracking_parameter(level, parameter)
            for level, parameter in ID_PARAMETERS.items()
        )
    )
    aggregates = [
        F.sum("sessions").alias("sessions"),
        F.sum("purchases").alias("purchases"),
    ]
    totals_by_id = (
        mart.filter(medium.isin(*PAID_MEDIA))
        .select(
            "session_source",
            "sessions",
            col("purchase_count").alias("purchases"),
            inline(checks),
        )
        .groupBy("session_source", "parameter", "level", "id", "fault")
        .agg(*aggregates)
    )
    name_counts = names.as_table().groupBy("level", "id").agg(count("*").alias("names"))
    lookup_status = (
        when(isnull("names"), "unknown")
        .when(col("names") > 1, "ambiguous")
        .otherwise("ok")
    )
    status = coalesce("fault", lookup_status).alias("status")
    return (
        null_safe_join(totals_by_id, name_counts, ["id", "level"])
        .groupBy("session_source", "parameter", status)
        .agg(*aggregates)
    )


def flag_spend_anomalies(
    cost: DataFrame, history_days: int = 14, min_days: int = 7, factor: int = 3
) -> DataFrame:
    """Flag campaign days whose spend is more than ``factor`` times above or below the trailing median."""
    campaign_key = ("platform", "campaign_id")
    daily = cost.filter(isnotnull("campaign_id")).groupBy(*campaign_key, "date_day")
    daily = daily.agg(total(to_cents("spend")).alias("spend_cents"))

    # After aggregation there is one row per campaign and day, so window partition size is bounded by the date range.
    trailing_window = (
        Window.partitionBy(*campaign_key)
        .orderBy(unix_date("date_day"))
        .rangeBetween(-history_days, -1)
    )
    observed_days = count("*").over(trailing_window)
    trailing_median = when(
        observed_days >= min_days, percentile("spend_cents", 0.5).over(trailing_window)
    )
    spend = col("spend_cents")
    median = col("median_cents")
    flag = (
        when(median.isNull() | (median <= 0), "unknown")
        .when(spend > factor * median, "high")
        .when(factor * spend < median, "low")
        .otherwise("normal")
    )
    return daily.withColumns(
        {"history_days": observed_days, "median_cents": trailing_median}
    ).withColumn("flag", flag)


def _validate_tracking_parameter(level: str, parameter: str) -> Column:
    url = landing_url()
    value = col(f"session_{parameter}")
    error = (
        when(url.isNull(), "no_url")
        .when(value.isNull(), "missing")
        .when(is_parameter_suffix_match(url, parameter), "misread")
        .when(value == "", "empty")
    )
    return struct(
        lit(parameter).alias("parameter"),
        lit(level).alias("level"),
        value.alias("id"),
        error.alias("fault"),
    )
