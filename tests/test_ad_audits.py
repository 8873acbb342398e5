"""Tests for the ad audit and efficiency reports, with hand-computed results for ties, nulls and boundary values."""

from clickweave.ads import jobs
from clickweave.functions.times import MICROS_PER_DAY
from tests.building import cost_row, day, event, write_inputs
from tests.comparing import assert_rows_equal


def _landing_event(query, name="page_view", **overrides):
    params = {"session_number": 1, "source": "g", "medium": "cpc", **overrides}
    return event(name, page_location=None if query is None else f"/?{query}", **params)


def test_name_history_versions_reverted_names_and_ignores_nulls(spark, tmp_path):
    names = [(0, "a"), (1, None), (2, "a"), (3, "a"), (3, "b"), (4, "a")]
    rows = [cost_row(day_offset, ad_id="1", ad_name=name) for day_offset, name in names]
    history_df = jobs.ad_name_history(
        spark, write_inputs(tmp_path, ad_report=[*rows, cost_row(ad_name="no id")] * 2)
    )
    expected = [
        (1, "a", day(0), day(2), day(3)),
        (2, "b", day(3), day(3), day(4)),
        (3, "a", day(4), day(4), None),
    ]
    assert_rows_equal(history_df.drop("level", "platform", "id"), expected)


def test_spend_reconciliation_rounds_each_row_to_cents(spark, tmp_path):
    ads = [cost_row(spend=0.125, clicks=1)] * 2 + [
        cost_row(campaign_id="1", spend=-0.125),
        cost_row(campaign_id="2", clicks=1),
    ]
    campaigns = [
        cost_row(spend=0.26, clicks=2),
        cost_row(campaign_id="2"),
        cost_row(campaign_id="3", spend=1.0),
    ]
    reconciliation_df = jobs.spend_reconciliation(
        spark, write_inputs(tmp_path, ad_report=ads, campaign_report=campaigns)
    )
    expected = [
        (None, 26, 26, 0, 2, 2, "match"),
        ("1", -13, None, 13, 0, None, "ads_only"),
        ("2", 0, 0, 0, 1, 0, "mismatch"),
        ("3", None, 100, 100, None, 0, "campaign_only"),
    ]
    assert_rows_equal(reconciliation_df.drop("date_day", "platform"), expected)


def test_anomaly_requires_seven_of_fourteen_prior_days_and_over_threefold_change(
    spark, tmp_path
):
    cases = {
        "triple": (14, 9.0),
        "more": (14, 9.01),
        "third": (14, 1.0),
        "less": (14, 0.99),
        "late": (15, 99.0),
    }
    rows = [
        cost_row(day_offset, campaign_id=name, spend=3.0)
        for name in cases
        for day_offset in range(7)
    ]
    rows += [
        cost_row(day_offset, campaign_id=name, spend=spend)
        for name, (day_offset, spend) in cases.items()
    ]
    anomalies_df = jobs.campaign_spend_anomalies(
        spark, write_inputs(tmp_path, campaign_report=rows)
    )
    actual_df = anomalies_df.filter(anomalies_df.date_day > day(6)).select(
        "campaign_id", "history_days", "median_cents", "flag"
    )
    expected_flags = {
        "triple": "normal",
        "more": "high",
        "third": "normal",
        "less": "low",
    }
    assert_rows_equal(
        actual_df,
        [
            *((name, 7, 300.0, flag) for name, flag in expected_flags.items()),
            ("late", 6, None, "unknown"),
        ],
    )


def test_campaign_day_purchases_are_counted_once_per_platform(spark, tmp_path):
    rows = [
        cost_row(6, platform, campaign_id="1", spend=5.0, clicks=2)
        for platform in ("Facebook", "facebook")
    ]
    rows += [
        cost_row(6, "g", campaign_id="1", spend=0.004),
        cost_row(6, "g", spend=99.0),
    ]
    purchase = _landing_event(
        "utm_id=1", "purchase", at=6 * MICROS_PER_DAY, event_value_in_usd=30.0
    )
    weekly_df = jobs.campaign_efficiency_rollup(
        spark, write_inputs(tmp_path, campaign_report=rows, web_events=[purchase])
    )
    meta_metrics = (4, 0, 10.0, 1, 30.0, None, 2.5, 10.0, 3.0)
    google_metrics = (0, 0, 0.004, 1, 30.0, None, None, 0.004, None)
    expected = [
        ("campaign", "meta", "1", *meta_metrics),
        ("platform", "meta", None, *meta_metrics),
        ("campaign", "g", "1", *google_metrics),
        ("platform", "g", None, *google_metrics),
        ("all", None, None, 4, 0, 10.004, 2, 60.0, None, 2.501, 5.002, 60 / 10.004),
    ]
    assert_rows_equal(weekly_df, [(day(0), *row) for row in expected])


def test_campaign_days_present_in_only_one_source_are_unmatched(spark, tmp_path):
    visits = [("utm_id=1", 0), ("utm_id=1", 2), ("utm_id=9", 0), ("utm_id=", 0)]
    events = [
        _landing_event(query, at=day_offset * MICROS_PER_DAY, session=session_id)
        for session_id, (query, day_offset) in enumerate(visits)
    ]
    rows = [
        cost_row(0, campaign_id="1"),
        *[cost_row(1, campaign_id="1", spend=2.0)] * 2,
        cost_row(1, campaign_id=""),
    ]
    unmatched_df = jobs.campaign_days_unmatched(
        spark, write_inputs(tmp_path, web_events=events, campaign_report=rows)
    )
    expected = [
        (day(1), "1", "paid_only", True, 0, 4.0, None, None, None),
        (day(2), "1", "site_only", True, None, None, 1, 0, 0.0),
        (day(0), "9", "site_only", False, None, None, 1, 0, 0.0),
    ]
    assert_rows_equal(unmatched_df, expected)


def test_acquisition_uses_first_visit_and_end_exclusive_revenue_windows(
    spark, tmp_path
):
    revenue_by_offset = {
        7 * MICROS_PER_DAY - 1: 1.0,
        7 * MICROS_PER_DAY: 10.0,
        30 * MICROS_PER_DAY: 100.0,
    }
    events = [
        _landing_event("utm_id=1"),
        _landing_event("utm_id=tied", session=2),
        *(
            event("purchase", offset, session=offset, event_value_in_usd=revenue)
            for offset, revenue in revenue_by_offset.items()
        ),
        _landing_event("utm_id=1", client="browser"),
        _landing_event("utm_id=1", client="returning", session_number=2),
        _landing_event("utm_id=free", client="other"),
    ]
    data_dir = write_inputs(
        tmp_path,
        web_events=events,
        campaign_report=[cost_row(campaign_id="1", spend=4.0)] * 2,
    )
    expected = [
        ("1", 2, 1, 1.0, 11.0, 111.0, 8.0, 4.0),
        ("free", 1, 0, 0.0, 0.0, 0.0, None, None),
    ]
    assert_rows_equal(jobs.acquisition_campaign_value(spark, data_dir), expected)


def test_paid_session_gets_first_matching_tag_status(spark, tmp_path):
    status_by_query = {
        None: "no_url",
        "x=1": "missing",
        "lead_id=&ad_id=1": "misread",
        "ad_id=": "empty",
        "ad_id=01": "unknown",
        "ad_id=2": "ambiguous",
        "x#ad_id=1": "ok",
    }
    events = [
        _landing_event(query, session=session_id, medium="CPC")
        for session_id, query in enumerate(status_by_query)
    ]
    events.append(_landing_event("ad_id=1", session=99, medium="cpc "))
    ads = [
        cost_row(ad_id="1"),
        cost_row(ad_id="2"),
        cost_row(ad_id="2", ad_name="named"),
    ]
    audit_df = jobs.tracking_tag_audit(
        spark, write_inputs(tmp_path, web_events=events, ad_report=ads)
    )
    assert_rows_equal(
        audit_df.filter("parameter = 'ad_id'"),
        [("google", "ad_id", status, 1, 0) for status in status_by_query.values()],
    )


def test_top_ten_ads_rank_by_purchases_then_sessions_then_lexicographic_id(
    spark, tmp_path
):
    events = [_landing_event(f"ad_id={ad_id}", session=ad_id) for ad_id in range(1, 13)]
    events += [
        _landing_event("ad_id=8", session=20),
        event("purchase", at=1, session=9),
    ]
    ads = [cost_row(30, ad_id=str(ad_id)) for ad_id in range(13)] + [
        cost_row(31, ad_id="1")
    ]
    top_ads_df = jobs.top_ads_by_purchases(
        spark, write_inputs(tmp_path, web_events=events, ad_report=ads)
    )
    assert_rows_equal(
        top_ads_df.select("position", "ad_id"),
        enumerate("9 8 1 10 11 12 2 3 4 5".split(), start=1),
    )


def test_monthly_platform_conversions_are_left_joined_to_site_purchases(
    spark, tmp_path
):
    conversions = [
        {"date_day": day(day_offset), "campaign_id": 7, "conversions": 1.5}
        for day_offset in (0, 30, 31)
    ]
    events = [
        _landing_event(
            f"utm_id={campaign_id}",
            "purchase",
            client=campaign_id,
            event_value_in_usd=8.0,
        )
        for campaign_id in ("7", "unclaimed")
    ]
    gap_df = jobs.platform_claim_gap(
        spark,
        write_inputs(
            tmp_path, web_events=events, google_ads_campaign_report=conversions
        ),
    )
    assert_rows_equal(
        gap_df,
        [(day(0), "7", 3.0, 0.0, 1, 8.0, 3.0), (day(31), "7", 1.5, 0.0, 0, 0.0, None)],
    )
