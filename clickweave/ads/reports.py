"""Ad and campaign reports that combine cost with platform-reported and site-measured conversions.

Both take the cost report and daily platform conversions (``claims``) for their level, the session mart before name
mapping, and the session days attributed to their last non-direct touch.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from clickweave.ads import site_results
from clickweave.ads.claims import get_conversion_table_names
from clickweave.ads.names import AdNames
from clickweave.ads.site_results import CAMPAIGN_DAY_KEY
from clickweave.functions.traffic import report_platform
from clickweave.operators.lookups import null_safe_join
from clickweave.sessions.mart import with_names
from clickweave.settings import Settings

_NAME_COLUMN_MAPPING = {
    "account_name": "account",
    "campaign_name": "campaign",
    "ad_group_name": "ad_group",
    "ad_name": "ad",
}
_MEASURES = (
    "session_source",
    "session_medium",
    "clicks",
    "impressions",
    "spend",
    "platform_conversions",
    "platform_conversions_value",
    "session_conversions",
    "session_revenue",
    "last_non_direct_conversions",
    "last_non_direct_revenue",
)


def ad_report(
    cost: DataFrame,
    claims: DataFrame,
    mart: DataFrame,
    attributed: DataFrame,
    names: AdNames,
    settings: Settings,
) -> DataFrame:
    """Union daily ad cost, converting sessions and attributed purchases for downstream aggregation by name."""
    paid = null_safe_join(cost, claims, ["ad_id", "date_day"]).withColumnsRenamed(
        _NAME_COLUMN_MAPPING
    )
    converting_sessions = site_results.filter_sessions_by_host(mart, settings).filter(
        col("conversions") > 0
    )
    sessions = with_names(converting_sessions, names, stays_wide=False).select(
        col("session_start_date").alias("date_day"),
        col("session_campaign").alias("campaign"),
        col("session_ad_group").alias("ad_group"),
        col("session_ad_name").alias("ad"),
        "session_source",
        "session_medium",
        col("conversions").alias("session_conversions"),
        col("sum_event_value_in_usd").alias("session_revenue"),
    )
    purchases = site_results.get_last_non_direct_purchases(attributed, names, settings)

    report = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [paid, sessions, purchases],
    )
    casts = {
        name: col(name).cast("double")
        for name in ("session_conversions", "last_non_direct_conversions")
    }
    return report.withColumns(casts).select(
        "date_day", "platform", *_NAME_COLUMN_MAPPING.values(), *_MEASURES
    )


def campaign_report(
    cost: DataFrame,
    claims: DataFrame,
    mart: DataFrame,
    attributed: DataFrame,
    names: AdNames,
    settings: Settings,
) -> DataFrame:
    """Join each cost row to the totals for its campaign and day. Platform is not part of the join key.

    With ``keep_site_only_campaign_days``, days without cost are also included if the campaign id is non-empty and
    the campaign had a session or a purchase.
    """
    sessions = site_results.build_session_rollup(mart, settings, names).filter(
        isnotnull("campaign_id")
    )
    purchases = site_results.build_last_non_direct_rollup(attributed, settings).filter(
        isnotnull("campaign_id")
    )

    report = cost.withColumn(
        "platform", report_platform(col("platform"))
    ).withColumnsRenamed(_NAME_COLUMN_MAPPING)
    for rollup in (sessions, purchases):
        if settings.keep_site_only_campaign_days:
            report = report.join(rollup, list(CAMPAIGN_DAY_KEY), "full")
        else:
            report = null_safe_join(report, rollup, CAMPAIGN_DAY_KEY)
    if settings.keep_site_only_campaign_days:
        has_traffic = (col("sessions") > 0) | (col("last_non_direct_conversions") > 0)
        report = report.filter(
            isnotnull("platform") | ((col("campaign_id") != "") & has_traffic)
        )
    report = null_safe_join(report, claims, CAMPAIGN_DAY_KEY)
    return report.select(
        *CAMPAIGN_DAY_KEY, "platform", "account", "campaign", *_MEASURES, "sessions"
    )


REPORT_BUILDERS = {"ad": ad_report, "campaign": campaign_report}


def get_cost_table_names(level: str, settings: Settings) -> list[str]:
    """Return the names of the cost and platform conversion input tables for ``level``."""
    return [f"{level}_report", *get_conversion_table_names(level, settings)]


def get_report_input_tables(settings: Settings) -> list[str]:
    """Return the names of all input tables for the ad and campaign reports."""
    return [
        "web_events",
        *(
            table
            for level in REPORT_BUILDERS
            for table in get_cost_table_names(level, settings)
        ),
    ]


def union_reports(reports_by_level: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports, recording each row's level in ``report``. Missing columns are filled with null."""
    labelled_reports = (
        df.withColumn("report", lit(level)) for level, df in reports_by_level.items()
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_reports
    )
    return combined.select(
        "report",
        *CAMPAIGN_DAY_KEY,
        "platform",
        *_NAME_COLUMN_MAPPING.values(),
        *_MEASURES,
        "sessions",
    )
