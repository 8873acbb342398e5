"""Paid-media jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickweave import presets
from clickweave.ads import audits, efficiency, reports, site_results
from clickweave.ads.claims import read_platform_conversions
from clickweave.ads.names import AdNames, build_name_history
from clickweave.attribution.last_touch import attribute
from clickweave.events.staging import read_events
from clickweave.sessions.mart import session_mart
from clickweave.sessions.tables import (
    summarize_session_days,
    summarize_sessions,
    summarize_sessions_and_days,
)
from clickweave.settings import DEFAULTS, Settings
from clickweave.sources.inputs import read_input
from clickweave.sources.scratch import output_path
from clickweave.sources.tables import empty_table, write_table


def ad_name_mappings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = presets.MAPPED_NAMES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the campaign, ad group and ad id-to-name lookups and return their union, unless mapping is disabled."""
    names = AdNames.read(spark, data_dir, settings)
    if not settings.maps_names:
        return empty_table(spark, names.as_table().schema)
    written_lookups = {
        level: write_table(lookup, output_path(spark, output_dir, f"{level}_names"))
        for level, lookup in names.lookups.items()
    }
    return AdNames(written_lookups).as_table()


def ad_name_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the name history of each campaign, ad group and ad, with validity date ranges."""
    history = build_name_history(read_input(spark, data_dir, "ad_report"))
    return write_table(history, output_path(spark, output_dir, "ad_name_history"))


def platform_conversions_daily(
    spark: SparkSession, data_dir: str, settings: Settings = presets.ALL_PLATFORMS
) -> DataFrame:
    """Return daily platform-reported conversions per ad and per campaign, including days without cost."""

    def read_level(level: str) -> DataFrame:
        df = read_platform_conversions(
            spark, data_dir, level, settings
        ).withColumnRenamed(f"{level}_id", "id")
        return df.select(lit(level).alias("level"), "*")

    return read_level("ad").unionByName(read_level("campaign"))


def ad_report_enriched(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = presets.MAPPED_NAMES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the ad report with cost, platform conversions, session conversions and last non-direct purchases."""
    cost = read_input(spark, data_dir, "ad_report")
    platform_conversions = read_platform_conversions(spark, data_dir, "ad", settings)
    names = AdNames.read(spark, data_dir, settings)
    report = reports.ad_report(
        cost,
        platform_conversions,
        *_site_tables(spark, data_dir, settings),
        names,
        settings,
    )
    return write_table(
        report, output_path(spark, output_dir, "ad_report_enriched"), ["date_day"]
    )


def ad_report_enriched_all_options(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = presets.ALL_REPORT_OPTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the ad report with Facebook conversions, counting purchases as conversions and excluding internal hosts."""
    return ad_report_enriched(spark, data_dir, settings, output_dir)


def campaign_report_enriched(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = presets.MAPPED_NAMES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the daily campaign report, joining cost, platform conversions, sessions and last non-direct purchases."""
    cost = read_input(spark, data_dir, "campaign_report")
    platform_conversions = read_platform_conversions(
        spark, data_dir, "campaign", settings
    )
    names = AdNames.read(spark, data_dir, settings)
    report = reports.campaign_report(
        cost,
        platform_conversions,
        *_site_tables(spark, data_dir, settings),
        names,
        settings,
    )
    table = (
        "campaign_report_all_traffic"
        if settings.keep_site_only_campaign_days
        else "campaign_report_enriched"
    )
    return write_table(report, output_path(spark, output_dir, table), ["date_day"])


def campaign_report_enriched_all_options(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = presets.ALL_REPORT_OPTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the campaign report for all platforms, counting purchases as conversions and excluding internal hosts."""
    return campaign_report_enriched(spark, data_dir, settings, output_dir)


def campaign_report_all_traffic(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = presets.ALL_TRAFFIC,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the campaign report, including tagged sessions and purchases on days without cost."""
    return campaign_report_enriched(spark, data_dir, settings, output_dir)


def campaign_session_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = presets.MAPPED_NAMES
) -> DataFrame:
    """Aggregate sessions, conversions and revenue by start date and campaign id, as in the campaign report."""
    names = AdNames.read(spark, data_dir, settings) if settings.maps_names else None
    return site_results.build_session_rollup(
        _mart(spark, data_dir, settings), settings, names
    )


def campaign_last_non_direct_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate purchases and revenue by purchase date and the campaign id of the last non-direct touch."""
    return site_results.build_last_non_direct_rollup(
        _attributed(spark, data_dir, settings), settings
    )


def last_non_direct_purchases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return purchasing session days with the campaign, ad group and ad of their last non-direct touch."""
    names = AdNames.read(spark, data_dir, settings)
    return site_results.get_last_non_direct_purchases(
        _attributed(spark, data_dir, settings), names, settings
    )


def campaign_days_unmatched(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find campaign days with cost but no sessions, or with tagged traffic but no row in the campaign report."""
    cost = read_input(spark, data_dir, "campaign_report")
    return audits.find_unmatched_campaign_days(cost, _mart(spark, data_dir, settings))


def platform_claim_gap(
    spark: SparkSession, data_dir: str, settings: Settings = presets.ALL_PLATFORMS
) -> DataFrame:
    """Compare platform-reported conversions with site-attributed purchases per campaign and month."""
    platform_conversions = read_platform_conversions(
        spark, data_dir, "campaign", settings
    )
    return audits.compare_platform_conversions(
        platform_conversions, campaign_last_non_direct_rollup(spark, data_dir, settings)
    )


def spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile spend between the ad-level and campaign-level reports per campaign and day."""
    ad_cost, campaign_cost = (
        read_input(spark, data_dir, table) for table in ("ad_report", "campaign_report")
    )
    return audits.reconcile_spend(ad_cost, campaign_cost)


def tracking_tag_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Audit the landing URLs of paid sessions for missing, misparsed, unknown or ambiguous ad ids."""
    return audits.audit_tracking_parameters(
        _mart(spark, data_dir, settings), AdNames.read(spark, data_dir, settings)
    )


def campaign_spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a campaign's spend is far above or below its trailing two-week median."""
    return audits.flag_spend_anomalies(read_input(spark, data_dir, "campaign_report"))


def campaign_efficiency_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute weekly CTR, CPC, cost per purchase and ROAS by campaign, by platform and overall."""
    cost = read_input(spark, data_dir, "campaign_report")
    return efficiency.compute_weekly_efficiency(
        cost, campaign_last_non_direct_rollup(spark, data_dir, settings)
    )


def top_ads_by_purchases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ten ads per platform and month, ranked by site purchases."""
    return efficiency.get_top_ads(
        read_input(spark, data_dir, "ad_report"), _mart(spark, data_dir, settings)
    )


def acquisition_campaign_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each campaign's spend with the cumulative revenue from the clients it acquired."""
    cost = read_input(spark, data_dir, "campaign_report")
    return efficiency.compute_acquisition_value(cost, _mart(spark, data_dir, settings))


def _mart(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    settings = settings.with_purchases_and_ad_ids()
    return session_mart(
        summarize_sessions(read_events(spark, data_dir, settings), settings), settings
    )


def _attributed(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return attribute(
        summarize_session_days(read_events(spark, data_dir, settings), settings),
        settings.lookback_days,
    )


def _site_tables(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    settings.require_names()
    sessions, session_days = summarize_sessions_and_days(
        read_events(spark, data_dir, settings), settings, devices=False
    )
    return session_mart(sessions, settings), attribute(
        session_days, settings.lookback_days
    )
