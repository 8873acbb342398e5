"""Tests for error-prone business rules in the paid media reports."""

import pytest

from clickweave import Settings, SettingsError, presets
from clickweave.ads import jobs
from clickweave.definitions import get_sql_definition
from clickweave.functions.times import MICROS_PER_DAY
from clickweave.sessions.jobs import landing_page_performance
from clickweave.sources.tables import read_table
from tests.building import cost_row, day, event, write_inputs
from tests.comparing import assert_matches_sql, assert_rows_equal


def _paid_visit_event(url, **kwargs):
    return event(
        page_location=url, session_number=1, source="fb", medium="cpc", **kwargs
    )


def _ad_conversion_row(conversions, value):
    return {
        "date_day": day(0),
        "ad_id": 7,
        "campaign_id": 7,
        "conversions": conversions,
        "conversions_value": value,
    }


def test_platform_conversions_join_all_rows_with_matching_id_and_coalesce_per_metric(
    spark, tmp_path
):
    rows = [
        cost_row(0, platform, ad_id="7", campaign_id="7")
        for platform in ("google_ads", "Facebook_Ads")
    ]
    data_dir = write_inputs(
        tmp_path,
        ad_report=rows,
        campaign_report=rows,
        google_ads_ad_report=[_ad_conversion_row(0.0, None)],
        facebook_ads_ad_report=[_ad_conversion_row(1.0, 5.0)] * 2,
        facebook_ads_campaign_report=[_ad_conversion_row(None, 5.0)],
        microsoft_ads_campaign_report=[_ad_conversion_row(3.0, 9.0)],
    )
    columns = ("platform", "platform_conversions", "platform_conversions_value")
    ad_df = jobs.ad_report_enriched_all_options(spark, data_dir).select(*columns)
    assert_rows_equal(ad_df, [("google_ads", 0.0, 10.0), ("Facebook_Ads", 0.0, 10.0)])
    campaign_df = jobs.campaign_report_enriched_all_options(spark, data_dir).select(
        *columns
    )
    assert_rows_equal(campaign_df, [("google_ads", 3.0, 5.0), ("meta_Ads", 3.0, 5.0)])


def test_site_only_traffic_is_reported_only_when_enabled(spark, tmp_path):
    events = [
        _paid_visit_event(url, session=session_id)
        for session_id, url in enumerate(["/?utm_id=1", "/?utm_id=2", "/"])
    ]
    data_dir = write_inputs(
        tmp_path,
        web_events=events,
        campaign_report=[cost_row(campaign_id="1"), cost_row()],
    )
    columns = ("campaign_id", "session_source", "sessions")
    rows_with_cost = [("1", "meta", 1), (None, None, None)]

    assert_rows_equal(
        jobs.campaign_report_enriched(spark, data_dir).select(*columns), rows_with_cost
    )
    all_traffic_settings = Settings(map_names=True, keep_site_only_campaign_days=True)
    report_df = jobs.campaign_report_enriched(spark, data_dir, all_traffic_settings)
    assert_rows_equal(report_df.select(*columns), [*rows_with_cost, ("2", "meta", 1)])


def test_empty_and_null_campaign_ids_are_grouped_separately(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        web_events=[
            _paid_visit_event("/?utm_id=&a", session=1),
            _paid_visit_event("/", session=2),
        ],
    )
    assert_rows_equal(
        jobs.campaign_session_rollup(spark, data_dir).select("campaign_id", "sessions"),
        [("", 1), (None, 1)],
    )


def test_session_conversions_use_configured_field_but_touch_conversions_use_purchases(
    spark, tmp_path
):
    report_df = jobs.ad_report_enriched(
        spark, write_inputs(tmp_path, web_events=[_paid_visit_event("/")])
    )
    assert_rows_equal(
        report_df.select("session_conversions", "last_non_direct_conversions"),
        [(1.0, None)],
    )


def test_sessions_are_filtered_by_first_event_but_touches_by_first_url(spark, tmp_path):
    internal_url = f"https://{presets.INTERNAL_HOSTS[0]}/"
    events = [
        event("session_start", at=0),
        _paid_visit_event(internal_url, at=1),
        event("purchase", at=2),
    ]
    report_df = jobs.ad_report_enriched_all_options(
        spark, write_inputs(tmp_path, web_events=events)
    )
    assert_rows_equal(
        report_df.select("session_conversions", "last_non_direct_conversions"),
        [(1.0, None)],
    )


def test_purchase_is_attributed_to_touch_campaign_on_purchase_date(spark, tmp_path):
    events = [
        _paid_visit_event("/?utm_id=1", campaign="tracked"),
        event("purchase", 2 * MICROS_PER_DAY, session=2, event_value_in_usd=5.0),
    ]
    campaign_without_ads = cost_row(campaign_id="1", campaign_name="no ads")
    data_dir = write_inputs(
        tmp_path, web_events=events, campaign_report=[campaign_without_ads]
    )
    assert_rows_equal(
        jobs.campaign_last_non_direct_rollup(spark, data_dir),
        [(day(0), "1", 0, 0.0), (day(2), "1", 1, 5.0)],
    )
    # Names are looked up only in the ad-level report, and a touch's source keeps its raw, undecoded value.
    purchases_df = jobs.last_non_direct_purchases(spark, data_dir)
    assert_rows_equal(
        purchases_df.select("date_day", "campaign", "session_source"),
        [(day(2), "tracked", "fb")],
    )


@pytest.mark.parametrize(
    "report",
    [jobs.tracking_tag_audit, jobs.top_ads_by_purchases, landing_page_performance],
)
def test_reports_are_independent_of_mart_settings(spark, messy_dir, report):
    minimal_mart_settings = Settings(
        conversion_events=("sign_up",), landing_url_parameters=None
    )
    assert_matches_sql(
        report(spark, messy_dir, minimal_mart_settings),
        get_sql_definition(report.__name__),
        messy_dir,
    )


def test_name_mappings_are_written_per_level_only_when_enabled(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in", ad_report=[cost_row(ad_group_id="1", ad_group_name="kites")]
    )
    assert jobs.ad_name_mappings(
        spark, data_dir, Settings(), f"{tmp_path}/off"
    ).isEmpty()
    assert not (tmp_path / "off").exists()

    jobs.ad_name_mappings(spark, data_dir, output_dir=f"{tmp_path}/on")
    assert {table_dir.name for table_dir in (tmp_path / "on").iterdir()} == {
        "campaign_names",
        "ad_group_names",
        "ad_names",
    }
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/on/ad_group_names"), [("1", "kites")]
    )


@pytest.mark.parametrize(
    "report", [jobs.ad_report_enriched, jobs.campaign_report_enriched]
)
def test_enriched_reports_require_name_mapping(spark, empty_dir, report):
    with pytest.raises(SettingsError, match="map_names"):
        report(spark, empty_dir, Settings())


def test_site_only_rows_require_id_and_traffic_and_are_written_to_separate_table(
    spark, tmp_path
):
    events = [
        _paid_visit_event("/?utm_id=", client="untagged"),
        _paid_visit_event("/?utm_id=2"),
        event(at=MICROS_PER_DAY, session=2),
        event("purchase", at=2 * MICROS_PER_DAY, session=3),
    ]
    data_dir = write_inputs(
        tmp_path, web_events=events, campaign_report=[cost_row(5, campaign_id="")]
    )
    report_df = jobs.campaign_report_all_traffic(
        spark, data_dir, output_dir=f"{tmp_path}/out"
    )
    expected = [(day(5), "", None, None), (day(0), "2", 1, 0), (day(2), "2", None, 1)]
    assert_rows_equal(
        report_df.select(
            "date_day", "campaign_id", "sessions", "last_non_direct_conversions"
        ),
        expected,
    )
    assert [path.name for path in (tmp_path / "out").iterdir()] == [
        "campaign_report_all_traffic"
    ]
