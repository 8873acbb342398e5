"""Tests for the session tables, sessions mart and channel grouping, using hand-built sessions."""

import pytest

from clickweave import Parameter, Settings, SettingsError, presets
from clickweave.ads.names import AdNames
from clickweave.events.staging import read_events
from clickweave.functions.times import MICROS_PER_DAY
from clickweave.sessions import jobs, tables
from clickweave.sessions.mart import session_mart
from tests.building import (
    add_file,
    cost_row,
    day,
    event,
    flat,
    make_input_df,
    write_inputs,
)
from tests.comparing import assert_rows_equal, executed_plan


def _mart(spark, events, settings=Settings(), names=None):
    return session_mart(
        tables.summarize_sessions(flat(spark, events, settings), settings),
        settings,
        names,
    )


def test_timestamp_ties_are_broken_by_lowest_event_id(spark):
    events = [
        event(event_id=id_, page_location=f"/{id_}", session_number=1)
        for id_ in (3, 1, 2)
    ]
    assert _mart(spark, events).select(
        "landing_page", "landing_page_location"
    ).first() == ("/1", "/1")


def test_ad_ids_use_first_interaction_with_fallback_to_first_event(spark):
    events = [
        event("session_start", at=0, session=1, session_number=1),
        event("scroll", at=1, session=1),
        event("page_view", at=2, session=1, page_location="/?utm_id=1"),
        event("session_start", session=2, session_number=2, page_location="/?utm_id=2"),
    ]
    mart_df = _mart(spark, events).select(
        "landing_page", "landing_page_location", "session_utm_id"
    )
    assert_rows_equal(mart_df, [(None, "/?utm_id=1", "1"), ("/?utm_id=2", None, "2")])


def test_session_without_session_number_has_facts_but_null_attributes(spark):
    row = _mart(spark, [event(source="g", page_location="/?utm_id=1")]).first()
    assert (
        row.count_pageviews,
        row.session_utm_id,
        row.session_source,
        row.landing_page,
    ) == (1, "1", None, None)


def test_renamed_ad_duplicates_sessions_unless_latest_only(spark):
    events = [
        event(
            page_location="/?ad_id=7&utm_id=9",
            session_number=1,
            source="g",
            campaign="tracked",
        )
    ]
    rows = [
        cost_row(0, ad_id="7", ad_name="old"),
        cost_row(1, ad_id="7", ad_name="new"),
        cost_row(2, ad_name="without id"),
    ]
    report_df = make_input_df(spark, "ad_report", rows * 2)
    columns = ("session_ad_name", "session_campaign")

    all_names_df = _mart(spark, events, names=AdNames.from_report(report_df))
    assert_rows_equal(
        all_names_df.select(*columns), [("old", "tracked"), ("new", "tracked")]
    )
    latest_name_df = _mart(
        spark, events, names=AdNames.from_report(report_df, latest_only=True)
    )
    assert_rows_equal(latest_name_df.select(*columns), [("new", "tracked")])


@pytest.mark.parametrize(
    "field, expected",
    [("sign up.done_count", 1), ("count_pageviews + 2 * never_count + 5", 5)],
)
def test_conversions_field_accepts_column_or_expression(spark, field, expected):
    settings = Settings(
        conversion_events=("sign up.done", "never"), conversions_field=field
    )
    assert (
        _mart(spark, [event("sign up.done")], settings).first().conversions == expected
    )


@pytest.mark.parametrize("field", ["refund_count", "landing_page", "1 +"])
def test_rejects_invalid_conversions_field(spark, field):
    with pytest.raises(SettingsError, match="conversions_field"):
        _mart(spark, [], Settings(conversions_field=field))


def test_derived_properties_appear_in_both_dimensions(spark):
    settings = Settings(
        derived_session_properties=(Parameter("theme", name="last.theme"),)
    )
    events = flat(
        spark,
        [
            event(at=0, theme="light"),
            event(at=MICROS_PER_DAY, theme="dark"),
            event(at=MICROS_PER_DAY + 1),
        ],
    )
    sessions_df, daily_df = tables.summarize_sessions_and_days(events, settings)
    assert tables.session_dim(sessions_df, settings).first()["last.theme"] == "dark"
    assert_rows_equal(
        tables.session_dim_daily(daily_df, settings).select("`last.theme`"),
        [("light",), ("dark",)],
    )


def test_mart_plan_has_two_scans_and_no_joins(spark, small_dir):
    plan = executed_plan(
        session_mart(tables.summarize_sessions(read_events(spark, small_dir)))
    )
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        plan.count("Join"),
        plan.count("Window"),
    ) == (2, 2, 0, 0)


def test_rebuild_overwrites_all_mart_partitions(spark, tmp_path):
    for offset in (0, 1):
        data_dir = write_inputs(
            tmp_path / f"in{offset}", web_events=[event(at=offset * MICROS_PER_DAY)]
        )
        jobs.sessions_mart(spark, data_dir, output_dir=str(tmp_path))
    assert [partition.name for partition in tmp_path.glob("sessions_mart/*=*")] == [
        f"session_start_date={day(1)}"
    ]


def test_ad_tables_are_not_read_when_url_extraction_is_disabled(spark, tmp_path):
    add_file(tmp_path, "web_events", [event()])
    mart_df = jobs.sessions_mart(
        spark, str(tmp_path), Settings(map_names=True, landing_url_parameters=None)
    )
    assert mart_df.columns[-1] == "landing_page_location"


def test_channel_grouping_uses_lowest_matching_rule_order_and_min_source_category(
    spark, tmp_path
):
    rules = [
        {"rule_order": 9, "channel": "Any paid", "medium": "cpc"},
        {
            "rule_order": -1,
            "channel": "Paid search",
            "medium": "cpc",
            "source_category": "search",
        },
        *(
            {"rule_order": 10 + i, "channel": f"Partner {i}", "source": str(i)}
            for i in range(500)
        ),
    ]
    categories = [
        {"source": "g", "source_category": category}
        for category in ("video", "search", None)
    ]
    source_medium_pairs = [
        ("g", "cpc"),
        ("g", "cpc"),
        ("G", "cpc"),
        ("g", None),
        ("499", None),
        (None, "cpc"),
    ]
    events = [
        event(source=source, medium=medium) for source, medium in source_medium_pairs
    ]
    data_dir = write_inputs(
        tmp_path,
        web_events=events * 2,
        channel_rules=rules,
        source_categories=categories,
    )
    expected = [
        ("g", "cpc", "search", "Paid search", 2),
        ("G", "cpc", None, "Any paid", 1),
        ("g", None, "search", "Unassigned", 1),
        ("499", None, None, "Partner 499", 1),
    ]
    assert_rows_equal(jobs.channel_grouping(spark, data_dir), expected)


def test_pattern_rules_ignore_case_and_surrounding_spaces_in_session_models(
    spark, tmp_path
):
    cases = [
        (" M.FaceBook.com ", "CPC", "Paid Social"),
        ("G", " Paid_x", "Paid Search"),
        ("Newsletter-3", None, "Email"),
        ("\tnewsletter", None, "Unassigned"),
        ("blog", "referral", "Referral"),
        ("PAY.cardlantern.example", "referral", "Unassigned"),
    ]
    events = [
        event(session=i, source=source, medium=medium)
        for i, (source, medium, _) in enumerate(cases)
    ]
    data_dir = write_inputs(tmp_path, web_events=[*events, event(session=99)])
    sessions_df = jobs.session_traffic_sources(
        spark, data_dir, presets.CHANNEL_PATTERNS
    )
    expected = [*cases, ("(direct)", "(none)", "Direct")]
    assert_rows_equal(
        sessions_df.select("session_source", "session_medium", "channel"), expected
    )
    invalid_settings = Settings().updated(
        {"channel_rules": [{"channel": "x", "when": "typo"}]}
    )
    with pytest.raises(SettingsError, match="channel rule"):
        jobs.channel_grouping(spark, data_dir, invalid_settings)


def test_purchase_after_search_is_ordered_by_timestamp_then_event_id(spark, tmp_path):
    events = [
        event("purchase", session=1, event_id=1),
        event("search", session=1, event_id=2, search_term="before"),
        event("search", session=2, event_id=3, search_term="after"),
        event("purchase", session=2, event_id=4),
        event("search", at=1, session=2, event_id=5, search_term="after"),
        event("search", event_id=6, search_term=""),
    ]
    terms_df = jobs.site_search_terms(
        spark, write_inputs(tmp_path, web_events=events * 2)
    )
    assert_rows_equal(terms_df, [("s", "before", 1, 1, 0), ("s", "after", 2, 1, 1)])


def test_engaged_session_requires_ten_seconds_two_page_views_or_conversion(
    spark, tmp_path
):
    events = [
        event(session=1, engagement_time_msec=9_999),
        event(session=2, engagement_time_msec=10_000),
        *(event(session=3), event(session=3)),
        event("download", session=4),
    ]
    daily_df = jobs.session_engagement_daily(
        spark, write_inputs(tmp_path, web_events=events * 2)
    )
    assert_rows_equal(daily_df, [(day(0), "s", None, 4, 3, 0.75, 19.999)])


def test_name_mapping_shuffles_wide_mart_only_once(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    names = AdNames.from_report(
        make_input_df(
            spark, "ad_report", [cost_row(ad_id="1", ad_group_id="2", campaign_id="3")]
        )
    )
    plan = executed_plan(
        _mart(spark, [event(page_location="/?ad_id=1"), event(session=2)], names=names)
    )
    downstream_plan = plan.partition("FileScan parquet [stream_id")[0]
    assert downstream_plan != plan and downstream_plan.count("Exchange") == 1
