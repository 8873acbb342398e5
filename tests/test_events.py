"""Tests for event staging, flat event tables and quarantined events."""

import pytest
from pyspark.sql.functions import count, count_distinct

from clickweave import Parameter, Settings, SettingsError
from clickweave.events import flat_tables, jobs
from clickweave.events.staging import read_events, stage_events
from clickweave.functions.times import MICROS_PER_DAY
from clickweave.sessions.tables import session_facts, summarize_sessions
from clickweave.sources.tables import read_table
from tests.building import day, event, flat, make_input_df, write_inputs
from tests.comparing import assert_rows_equal, executed_plan, to_sorted_rows


def test_surrogate_keys_map_one_to_one_to_natural_keys(spark):
    events = [
        event(stream_id="a:1", client="b"),
        event(stream_id="a", client="1:b"),
        event(stream_id="a", client="1:b", at=MICROS_PER_DAY),
        event(stream_id="a", client="1:b", session=2),
        event(stream_id="a", client="", session=None),
        event(client=None),
    ]
    key_columns = ("client_key", "session_key", "session_partition_key")
    staged_df = stage_events(make_input_df(spark, "web_events", events))
    assert staged_df.agg(
        *map(count_distinct, key_columns), *map(count, key_columns)
    ).first() == (3, 3, 4, 5, 4, 4)


def test_models_can_be_built_from_published_events(spark, small_dir, tmp_path):
    jobs.staged_events(spark, small_dir, output_dir=str(tmp_path))
    published_df = read_table(spark, f"{tmp_path}/staged_events")
    assert {"event_params", "user_properties", "items", "device", "geo"} <= set(
        published_df.columns
    )
    expected_df = session_facts(summarize_sessions(read_events(spark, small_dir)))
    assert_rows_equal(
        session_facts(summarize_sessions(published_df)), to_sorted_rows(expected_df)
    )


def test_click_id_can_be_both_extracted_and_removed_from_url(spark):
    settings = Settings(
        event_url_parameters=("gclid",), excluded_url_parameters=("gclid",)
    )
    events_df = flat(spark, [event(page_location="/?gclid=1&a=2")], settings)
    assert events_df.select(
        "gclid", "page_location", "original_page_location"
    ).first() == ("1", "/?a=2", "/?gclid=1&a=2")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    plan = executed_plan(
        jobs.page_view_events(spark, small_dir, Settings(start_date=day(7)))
    )
    assert (
        "GreaterThanOrEqual(event_date,2024-01-08)" in plan
        and "EqualTo(event_name,page_view)" in plan
    )
    read_schema = plan.partition("ReadSchema")[2].partition("\n")[0]
    assert not any(
        field in read_schema
        for field in ("items", "geo", "user_properties", "double_value")
    )


def test_parameter_names_allow_dots_but_reject_column_collisions(spark):
    events_df = flat(spark, [event("quiz", **{"a.b": 1})])
    quiz_df = flat_tables.build_event_table(
        events_df, "quiz", Settings(default_parameters=(Parameter("a.b", "int_value"),))
    )
    assert quiz_df.first()["a.b"] == 1
    with pytest.raises(SettingsError, match="event_date"):
        flat_tables.build_event_table(
            events_df, "quiz", Settings(default_parameters=(Parameter("event_date"),))
        )


def test_recommended_event_tables_contain_only_their_own_parameters(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in", web_events=[event("login", method="link", search_term="kites")]
    )
    jobs.recommended_event_tables(spark, data_dir, output_dir=str(tmp_path))
    login_df, search_df = (
        spark.read.parquet(f"{tmp_path}/event_{name}") for name in ("login", "search")
    )
    assert login_df.first().method == "link" and "search_term" not in login_df.columns
    assert search_df.isEmpty() and search_df.columns[-2:] == [
        "session_id",
        "search_term",
    ]


def test_events_without_session_are_quarantined_once_with_reason(spark, tmp_path):
    events = [
        event(event_id=1),
        event(event_id=2, client=None),
        event(event_id=3, session=None, session_id="7"),
    ]
    jobs.event_quality_report(
        spark,
        write_inputs(tmp_path / "in", web_events=events * 2),
        output_dir=str(tmp_path),
    )
    quarantined_df = read_table(spark, f"{tmp_path}/quarantined_events")
    assert_rows_equal(
        quarantined_df.select("event_id", "reason"),
        [(2, "no_client"), (3, "no_session_id")],
    )


def test_export_lateness_counts_calendar_days_and_clamps_to_zero(spark, tmp_path):
    def make_exported_event(delay_micros):
        return event(exported_at=event(at=delay_micros)["exported_at"])

    events = [
        make_exported_event(-1),
        make_exported_event(MICROS_PER_DAY - 1),
        make_exported_event(MICROS_PER_DAY),
        make_exported_event(9 * MICROS_PER_DAY),
    ]
    lateness_df = jobs.export_lateness(
        spark, write_inputs(tmp_path, web_events=events * 2)
    )
    assert_rows_equal(
        lateness_df, [("p", 0, 2, 0.5), ("p", 1, 1, 0.75), ("p", 9, 1, 1.0)]
    )


def test_automatic_event_tables_contain_only_their_own_parameters(spark, tmp_path):
    parameters = {"page_location": "/", "file_name": "a.pdf", "engagement_time_msec": 5}
    events = [
        event(name, **parameters)
        for name in ("scroll", "download", "Download", "page_view")
    ]
    jobs.automatic_event_tables(
        spark, write_inputs(tmp_path, web_events=events * 2), output_dir=str(tmp_path)
    )

    def read_parameter_rows(event_name):
        df = read_table(spark, f"{tmp_path}/event_{event_name}")
        return to_sorted_rows(
            df.select(*(column for column in parameters if column in df.columns))
        )

    assert list(map(read_parameter_rows, ("scroll", "download", "first_visit"))) == [
        [("/", 5)],
        [("/", "a.pdf")],
        [],
    ]
