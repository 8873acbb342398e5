"""Site-measured ad performance: sessions attributed by landing URL, and purchases by last non-direct touch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, when

from clickweave.ads.names import ID_PARAMETERS, AdNames
from clickweave.functions.traffic import normalize_source
from clickweave.functions.urls import has_allowed_host, query_parameter
from clickweave.keys import SESSION_KEY
from clickweave.settings import DEFAULTS, Settings, SettingsError

CAMPAIGN_DAY_KEY = ("date_day", "campaign_id")


def filter_sessions_by_host(mart: DataFrame, settings: Settings) -> DataFrame:
    """Keep sessions whose landing page is not on an excluded host."""
    return mart.filter(has_allowed_host(col("landing_page"), settings.excluded_hosts))


def build_session_rollup(
    mart: DataFrame, settings: Settings = DEFAULTS, names: AdNames | None = None
) -> DataFrame:
    """Aggregate sessions, conversions and revenue from converting sessions by start date and campaign id.

    ``mart`` is the session mart before name mapping. If ``names`` is given, a session is counted once for each row it
    has in the mapped mart. Sessions are pre-aggregated per ad, so only the aggregates are joined and fanned out.
    """
    if "session_utm_id" not in mart.columns:
        raise SettingsError(
            "sessions can only be totalled by campaign with utm_id in landing_url_parameters"
        )
    has_conversion = col("conversions") > 0
    df = filter_sessions_by_host(mart, settings).withColumns(
        {
            "date_day": col("session_start_date"),
            "campaign_id": col("session_utm_id"),
            "session_source": normalize_source(col("session_source")),
            "session_conversions": _zero_unless(has_conversion, "conversions"),
            "session_revenue": _zero_unless(has_conversion, "sum_event_value_in_usd"),
        }
    )
    aggregates = [
        F.max(column).alias(column) for column in ("session_source", "session_medium")
    ]
    aggregates += [
        F.sum(column).alias(column)
        for column in ("session_conversions", "session_revenue", "sessions")
    ]
    if names is not None:
        id_columns = {
            "campaign": "campaign_id",
            "ad_group": "session_ad_group_id",
            "ad": "session_ad_id",
        }
        ad_day_key = ("date_day", *id_columns.values())
        df = names.attach(
            df.groupBy(*ad_day_key).agg(*aggregates), ad_day_key, **id_columns
        )
    return df.groupBy(*CAMPAIGN_DAY_KEY).agg(*aggregates)


def build_last_non_direct_rollup(
    attributed: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate purchases and revenue by purchase date and the campaign id of the last non-direct touch."""
    has_purchase = col("purchase_count") > 0
    campaign_id = extract_touch_id("campaign", settings)
    return (
        _filter_attributed_sessions(attributed, settings)
        .groupBy(
            col("session_partition_date").alias("date_day"),
            campaign_id.alias("campaign_id"),
        )
        .agg(
            F.sum("purchase_count").alias("last_non_direct_conversions"),
            F.sum(_zero_unless(has_purchase, "sum_event_value_in_usd")).alias(
                "last_non_direct_revenue"
            ),
        )
    )


def get_last_non_direct_purchases(
    attributed: DataFrame, names: AdNames, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return purchasing session days with the campaign, ad group and ad names of their last non-direct touch.

    A session day appears once per combination of matching names.
    """
    purchases = _filter_attributed_sessions(attributed, settings).filter(
        col("purchase_count") > 0
    )
    purchases = purchases.withColumns(
        {f"{level}_id": extract_touch_id(level, settings) for level in ID_PARAMETERS}
    )
    return names.attach(
        purchases,
        SESSION_KEY,
        campaign="campaign_id",
        ad_group="ad_group_id",
        ad="ad_id",
    ).select(
        *SESSION_KEY,
        col("session_partition_date").alias("date_day"),
        coalesce("campaign_name", "last_non_direct_campaign").alias("campaign"),
        col("ad_group_name").alias("ad_group"),
        col("ad_name").alias("ad"),
        col("last_non_direct_source").alias("session_source"),
        col("last_non_direct_medium").alias("session_medium"),
        col("purchase_count").alias("last_non_direct_conversions"),
        col("sum_event_value_in_usd").alias("last_non_direct_revenue"),
    )


def extract_touch_id(level: str, settings: Settings) -> Column:
    """Extract the campaign, ad group or ad id from the landing URL of a session day's attributed touch."""
    return query_parameter(
        col("touch_location"), ID_PARAMETERS[level], settings.anchored_url_parameters
    )


def _filter_attributed_sessions(attributed: DataFrame, settings: Settings) -> DataFrame:
    is_allowed = has_allowed_host(col("touch_location"), settings.excluded_hosts)
    return attributed.filter(isnotnull("touch_session_id") & is_allowed)


def _zero_unless(condition: Column, column: str) -> Column:
    return when(condition, col(column)).otherwise(0)
