"""Tests for loads, incremental refreshes and full builds: write scope, failure recovery and idempotency."""

import dataclasses
import datetime as dt
import threading
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from clickweave import Parameter, Settings, SettingsError, presets
from clickweave.attribution.jobs import last_non_direct_daily
from clickweave.attribution.last_touch import attribute
from clickweave.definitions import get_sql_definition
from clickweave.events.jobs import staged_events
from clickweave.functions.times import MICROS_PER_DAY
from clickweave.plans import backfill, build, erasure, jobs, paid_reports, refresh
from clickweave.sessions.jobs import session_facts
from clickweave.sources.properties import property_path
from clickweave.sources.schemas import SchemaError
from clickweave.sources.tables import read_table
from tests.building import (
    add_file,
    arrow_table,
    cost_row,
    day,
    event,
    make_input_df,
    write_inputs,
)
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    to_sorted_rows,
    count_shuffled_rows,
)


class SimulatedFailure(Exception):
    """Raised to simulate a failure partway through a job."""


def _list_parquet_files(directory):
    return {path for path in Path(directory).rglob("*.parquet") if path.is_file()}


def _write_shard(directory, day_offset, events=1):
    Path(directory).mkdir(exist_ok=True)
    table = arrow_table(
        "web_events", [event(at=day_offset * MICROS_PER_DAY) for _ in range(events)] * 2
    )
    pq.write_table(table, f"{directory}/events_{day(day_offset):%Y%m%d}.parquet")


@contextmanager
def _fail_before_storing(table_name):
    original_store = refresh.Refresh.store

    def store_or_fail(self, df, table, **options):
        if table.path.endswith(table_name):
            raise SimulatedFailure
        return original_store(self, df, table, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(refresh.Refresh, "store", store_or_fail)
        yield


@contextmanager
def _track_event_write_shuffles():
    """Yield a list that records the shuffled row count for each write of full event rows."""
    shuffle_counts = []
    original_parquet = DataFrameWriter.parquet

    def count_and_write(self, path):
        if "event_params" in self._df.columns:
            shuffle_counts.append(count_shuffled_rows(self._df, "event_params"))
        original_parquet(self, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", count_and_write)
        yield shuffle_counts


def _write_shards_with_duplicate_event(directory):
    for offset in range(2):
        shard_dir = Path(directory, f"events_{day(offset):%Y%m%d}")
        events = [event(at=offset * MICROS_PER_DAY) for _ in range(50)]
        shard_dir.mkdir(parents=True)
        pq.write_table(arrow_table("web_events", events), shard_dir / "0.parquet")
    pq.write_table(arrow_table("web_events", events[:1]), shard_dir / "1.parquet")


def test_shard_load_shuffles_only_duplicate_events(spark, tmp_path):
    _write_shards_with_duplicate_event(tmp_path)
    with _track_event_write_shuffles() as shuffle_counts:
        for _ in range(2):
            counts_df = jobs.refresh_event_shards(
                spark, str(tmp_path), output_dir=f"{tmp_path}/out"
            )
            assert_rows_equal(
                counts_df.select("event_date", "events"), [(day(0), 50), (day(1), 50)]
            )
    assert len(shuffle_counts) == 2 and max(shuffle_counts) <= 3
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_shard_load_skips_shards_before_start_date(spark, tmp_path):
    events = [
        event(at=MICROS_PER_DAY, items=[]),
        event(at=MICROS_PER_DAY, items=None),
        event(at=2 * MICROS_PER_DAY, items=[{}, None]),
    ]
    pq.write_table(
        arrow_table("web_events", events[:2] * 2), tmp_path / "events_20240102.parquet"
    )
    (tmp_path / "events_20240103").mkdir()
    pq.write_table(
        arrow_table("web_events", events[2:]).drop("event_date"),
        tmp_path / "events_20240103/0.parquet",
    )
    # These files are intentionally corrupt: reading either one would fail.
    (tmp_path / "events_20240101.parquet").write_text("not Parquet")
    (tmp_path / "events_intraday_20240103").write_text("not Parquet")

    for _ in range(2):
        counts_df = jobs.load_event_shards(
            spark, str(tmp_path), Settings(start_date=day(1)), f"{tmp_path}/out"
        )
        assert_rows_equal(
            counts_df.select("event_date", "events", "item_entries"),
            [(day(1), 2, 0), (day(2), 1, 2)],
        )
    stored_df = read_table(spark, f"{tmp_path}/out/web_events.parquet")
    assert (
        stored_df.orderBy("event_id").collect()
        == make_input_df(spark, "web_events", events).collect()
    )
    assert session_facts(spark, f"{tmp_path}/out").first().count_pageviews == 3


def test_shard_refresh_catches_up_after_five_day_gap(spark, tmp_path):
    def run_refresh():
        counts_df = jobs.refresh_event_shards(
            spark, str(tmp_path), output_dir=f"{tmp_path}/out"
        )
        return counts_df.select("event_date", "events")

    _write_shard(tmp_path, 0)
    assert_rows_equal(run_refresh(), [(day(0), 1)])
    for offset in range(6):
        _write_shard(tmp_path, offset, events=2)
    assert_rows_equal(run_refresh(), [(day(offset), 2) for offset in range(6)])
    # Intentionally corrupt: with no gap to catch up on, the next run must not read this shard.
    (tmp_path / "events_20240103.parquet").write_text("not Parquet")
    assert run_refresh().count() == 6


def test_shard_load_rejects_any_shard_with_missing_column(spark, tmp_path):
    _write_shard(tmp_path, 0)
    _write_shard(tmp_path, 2)
    pq.write_table(
        arrow_table("web_events", [event(at=MICROS_PER_DAY)]).drop("user_id"),
        tmp_path / "events_20240102.parquet",
    )
    with pytest.raises(SchemaError, match="user_id is missing"):
        jobs.load_event_shards(spark, str(tmp_path))


def test_incremental_window_is_computed_per_property(spark, tmp_path):
    def write_and_load_shards(events, **offsets_by_property):
        for property_id in offsets_by_property:
            for offset in offsets_by_property[property_id]:
                _write_shard(
                    property_path(str(tmp_path), f"{property_id}:1"), offset, events
                )
        loaded_rows = jobs.load_property_shards(
            spark, str(tmp_path), settings, f"{tmp_path}/out"
        ).collect()
        return {
            (row.property_id[0], row.event_date.day - 1): (row.loaded_by[0], row.events)
            for row in loaded_rows
        }

    settings = Settings(
        property_ids=("a:1", "b:1", "c:1"), incremental_days=2, start_date=day(1)
    )
    assert set(write_and_load_shards(1, a=[0, 1, 9], b=[1, 3])) == {
        ("a", 1),
        ("a", 9),
        ("b", 1),
        ("b", 3),
    }
    unchanged = [("a", 1), ("b", 1)]
    refreshed = [("a", 9), ("b", 2), ("b", 3), ("b", 6), ("c", 1)]
    expected = dict.fromkeys(unchanged, ("f", 1)) | dict.fromkeys(refreshed, ("i", 2))
    assert write_and_load_shards(2, a=[1, 7, 9], b=[1, 2, 3, 6], c=[0, 1]) == expected


def test_multi_property_load_shuffles_only_duplicate_events(spark, tmp_path):
    settings = Settings(property_ids=("a", "b"))
    for property_id in settings.property_ids:
        _write_shards_with_duplicate_event(property_path(str(tmp_path), property_id))
    with _track_event_write_shuffles() as shuffle_counts:
        for mode in ("full", "incremental"):
            counts_df = jobs.load_property_shards(
                spark, str(tmp_path), settings, f"{tmp_path}/out"
            )
            assert_rows_equal(
                counts_df.select("property_id", "loaded_by", "events"),
                [("a", mode, 50), ("b", mode, 50)] * 2,
            )
    assert len(shuffle_counts) == 2 and max(shuffle_counts) <= 6


def test_combine_properties_copies_only_incremental_window_after_initial_load(
    spark, tmp_path
):
    def append_events(property_id, *day_offsets):
        property_dir = Path(property_path(str(tmp_path), property_id))
        property_dir.mkdir(exist_ok=True)
        table = arrow_table(
            "web_events",
            [event(at=offset * MICROS_PER_DAY) for offset in day_offsets] * 2,
        )
        pq.write_table(
            table.drop("property_id"),
            property_dir / f"{len(_list_parquet_files(property_dir))}.parquet",
        )

    def run_combine():
        counts_df = jobs.combine_properties(
            spark, str(tmp_path), settings, f"{tmp_path}/out"
        )
        return counts_df.select("property_id", "event_date", "row_count")

    settings = Settings(property_ids=("007", "8"), incremental_days=2)
    append_events("007", 0, 1)
    append_events("8", 0)
    append_events("not listed", 0)
    assert_rows_equal(
        run_combine(), [("007", day(0), 2), ("007", day(1), 2), ("8", day(0), 2)]
    )
    append_events("007", 0, 1, 2)
    assert_rows_equal(
        run_combine(),
        [("007", day(0), 2), ("007", day(1), 4), ("007", day(2), 2), ("8", day(0), 2)],
    )
    assert session_facts(spark, f"{tmp_path}/out").first().count_pageviews == 5

    with pytest.raises(SettingsError, match="incremental_days"):
        jobs.combine_properties(
            spark, str(tmp_path), Settings(property_ids=("8",), incremental_days=None)
        )


def test_new_category_file_overwrites_lookup_table(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, web_events=[event(source="a"), event(source="b"), event(source="c")]
    )
    for lines in (["a,search"], ["b,video", "b,social", "c,"]):
        (tmp_path / "source_categories.csv").write_text(
            "\r\n".join(["source,source_category", *lines])
        )
        coverage_df = jobs.load_source_categories(
            spark, data_dir, output_dir=f"{tmp_path}/out"
        )
    assert_rows_equal(
        coverage_df,
        [("a", 1, False, None), ("b", 1, True, "social"), ("c", 1, True, None)],
    )


def test_refresh_ingests_late_events_only_within_incremental_window(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in",
        web_events=[
            event(at=offset * MICROS_PER_DAY, event_id=offset) for offset in (1, 2)
        ],
    )
    jobs.refresh_events(spark, data_dir, output_dir=str(tmp_path))
    old_files = _list_parquet_files(tmp_path / f"events/event_date={day(1)}")

    add_file(
        data_dir,
        "web_events",
        [
            event(at=offset * MICROS_PER_DAY, event_id=10 + offset)
            for offset in (1, 2, 4, 4)
        ],
    )
    for _ in range(2):
        stored_df = jobs.refresh_events(
            spark, data_dir, output_dir=str(tmp_path)
        ).select("event_id", "loaded_by")
        assert_rows_equal(
            stored_df,
            [(1, "full"), (2, "incremental"), (12, "incremental"), (14, "incremental")],
        )
    assert _list_parquet_files(tmp_path / f"events/event_date={day(1)}") == old_files


@pytest.mark.parametrize("stopped_run", [0, 1])
def test_refresh_recovers_from_failure_between_daily_table_writes(
    spark, tmp_path, stopped_run
):
    for run_index, day_offsets in enumerate([(0, 5), (5, 6)]):
        add_file(
            tmp_path,
            "web_events",
            [event(at=offset * MICROS_PER_DAY) for offset in day_offsets],
        )
        if run_index == stopped_run:
            with _fail_before_storing("session_dim_daily"):
                jobs.refresh_session_days(
                    spark, str(tmp_path), output_dir=str(tmp_path)
                )
        daily_df = jobs.refresh_session_days(
            spark, str(tmp_path), output_dir=str(tmp_path)
        )
    assert_rows_equal(
        daily_df.select("session_partition_date", "count_pageviews"),
        [(day(0), 1), (day(5), 2), (day(6), 1)],
    )


def test_attribution_refresh_finds_late_touches_in_older_partitions(spark, tmp_path):
    add_file(
        tmp_path,
        "web_events",
        [
            event(at=70 * MICROS_PER_DAY, session=2),
            event(at=79 * MICROS_PER_DAY, client="d", session=9),
        ],
    )
    jobs.refresh_last_non_direct(spark, str(tmp_path), output_dir=str(tmp_path))

    # The touch's timestamp is correct, but its export date is long before the lookback window.
    late_touch = event(at=60 * MICROS_PER_DAY, event_date=day(0), session=1, source="g")
    add_file(
        tmp_path, "web_events", [late_touch, event(at=80 * MICROS_PER_DAY, session=3)]
    )
    touches_df = jobs.refresh_last_non_direct(
        spark, str(tmp_path), output_dir=str(tmp_path)
    )
    assert_rows_equal(
        touches_df.select("session_id", "touch_session_id"),
        [(2, None), (3, 1), (9, None)],
    )


def test_campaign_attribution_credits_late_touch_and_preserves_older_partitions(
    spark, tmp_path
):
    earlier_purchase = event(
        "purchase",
        client="d",
        source="g",
        page_location="/?utm_id=1",
        event_value_in_usd=5.0,
    )
    add_file(
        tmp_path,
        "web_events",
        [earlier_purchase, event(at=9 * MICROS_PER_DAY, client="e")],
    )
    jobs.refresh_campaign_attribution(
        spark, str(tmp_path), output_dir=f"{tmp_path}/out"
    )
    old_files = {
        file
        for file in _list_parquet_files(tmp_path / "out")
        if file.parent.name.endswith(str(day(0)))
    }

    late_touch = event(at=2 * MICROS_PER_DAY, source="g", page_location="/?utm_id=7")
    add_file(
        tmp_path,
        "web_events",
        [
            late_touch,
            event(
                "purchase", at=10 * MICROS_PER_DAY, session=2, event_value_in_usd=50.0
            ),
        ],
    )
    rollup_df = jobs.refresh_campaign_attribution(
        spark, str(tmp_path), output_dir=f"{tmp_path}/out"
    )
    assert_rows_equal(rollup_df, [(day(0), "1", 1, 5.0), (day(10), "7", 1, 50.0)])
    assert len(old_files) == 4 and old_files <= _list_parquet_files(tmp_path / "out")


def test_staged_and_daily_tables_are_consistent_after_retry(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in", web_events=[event(at=0), event(at=5 * MICROS_PER_DAY)]
    )
    jobs.refresh_staged_tables(spark, data_dir, output_dir=str(tmp_path))
    old_files = {
        file
        for file in _list_parquet_files(tmp_path)
        if file.parent.name.endswith(str(day(0)))
    }

    add_file(
        data_dir,
        "web_events",
        [
            event("download", at=offset * MICROS_PER_DAY, source="g")
            for offset in (3, 5, 8, 20)
        ],
    )
    with _fail_before_storing("session_conversions_daily"):
        jobs.refresh_staged_tables(spark, data_dir, output_dir=str(tmp_path))
    events_df = jobs.refresh_staged_tables(spark, data_dir, output_dir=str(tmp_path))

    assert_rows_equal(
        events_df.groupBy("loaded_by", "download_count").count(),
        [("full", 0, 1), ("incremental", 1, 5)],
    )
    assert len(old_files) == 3 and old_files <= _list_parquet_files(tmp_path)
    for name in ("session_traffic_sources_daily", "session_conversions_daily"):
        assert_matches_sql(
            read_table(spark, f"{tmp_path}/{name}"), get_sql_definition(name), data_dir
        )


def test_paid_report_refresh_matches_rebuild_and_rewrites_only_changed_partitions(
    spark, tmp_path
):
    def refresh_and_diff_partitions():
        old_files = _list_parquet_files(
            tmp_path / "ad_report_enriched"
        ) | _list_parquet_files(tmp_path / "campaign_report_enriched")
        jobs.refresh_paid_reports(spark, data_dir, output_dir=str(tmp_path))
        for name in ("ad_report_enriched", "campaign_report_enriched"):
            assert_matches_sql(
                read_table(spark, f"{tmp_path}/{name}"),
                get_sql_definition(name),
                data_dir,
            )
            yield {
                int(file.parent.name[-2:]) - 1
                for file in _list_parquet_files(tmp_path / name) - old_files
            }

    visits = [
        event(at=0, client="d", page_location="/?ad_id=1"),
        event(at=5 * MICROS_PER_DAY),
        event(at=7 * MICROS_PER_DAY, client="e"),
    ]
    data_dir = write_inputs(
        tmp_path / "in",
        web_events=[*visits, event("purchase", at=9 * MICROS_PER_DAY, session=2)],
        ad_report=[cost_row(1, ad_id="1", ad_name="old")],
        campaign_report=[cost_row(offset, campaign_id="7") for offset in range(10)],
    )
    assert list(refresh_and_diff_partitions()) == [{0, 1, 5, 7}, set(range(10))]
    assert list(refresh_and_diff_partitions()) == [set(), set()]

    # A late event moves a session's start from day 5 to day 4, and the day 9 purchase is now attributed to it.
    add_file(
        data_dir,
        "web_events",
        [event(at=4 * MICROS_PER_DAY, source="g", page_location="/?utm_id=7")],
    )
    with _fail_before_storing("campaign_report_enriched"):
        jobs.refresh_paid_reports(spark, data_dir, output_dir=str(tmp_path))
    assert list(refresh_and_diff_partitions()) == [{4, 9}, {4, 5, 9}]

    add_file(data_dir, "ad_report", [cost_row(12, ad_id="1", ad_name="new")])
    assert list(refresh_and_diff_partitions()) == [{0, 12}, {0}]


def test_paid_report_refresh_reattributes_only_affected_clients_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def add_late_touch(client):
        add_file(
            data_dir,
            "web_events",
            [event(at=1, client=client, source="g", page_location="/?utm_id=7")],
        )

    def refresh_and_get_conversions():
        reports_df = jobs.refresh_paid_reports(
            spark, data_dir, output_dir=str(tmp_path)
        )
        return (
            reports_df.filter("report = 'campaign'").first().last_non_direct_conversions
        )

    def attribute_spy(session_days, lookback_days):
        clients_per_call.append({row.user_pseudo_id for row in session_days.collect()})
        return attribute(session_days, lookback_days)

    purchases = [event("purchase", client=client) for client in "abc"]
    clients_per_call = []
    data_dir = write_inputs(
        tmp_path / "in",
        web_events=purchases,
        campaign_report=[cost_row(campaign_id="7")],
    )
    monkeypatch.setattr(paid_reports, "attribute", attribute_spy)
    assert refresh_and_get_conversions() is None
    add_late_touch("a")
    assert refresh_and_get_conversions() == 1
    assert clients_per_call == [{"a", "b", "c"}, {"a"}]

    add_late_touch("b")
    with _fail_before_storing("/sessions"):
        refresh_and_get_conversions()
    assert refresh_and_get_conversions() == 2


def test_paid_reports_are_written_concurrently(spark, tmp_path, monkeypatch):
    barrier = threading.Barrier(2, timeout=60)
    original_store = refresh.Refresh.store

    def store_after_barrier(self, df, table):
        if table.path.endswith("report_enriched"):
            barrier.wait()
        return original_store(self, df, table)

    monkeypatch.setattr(refresh.Refresh, "store", store_after_barrier)
    data_dir = write_inputs(
        tmp_path / "in",
        web_events=[event()],
        ad_report=[cost_row()],
        campaign_report=[cost_row()],
    )
    reports_df = jobs.refresh_paid_reports(spark, data_dir, output_dir=str(tmp_path))
    assert_rows_equal(reports_df.select("report").distinct(), [("ad",), ("campaign",)])


def test_backfill_resumes_and_restages_partitions_missing_from_export(
    spark, tmp_path, monkeypatch
):
    def run_backfill(data_dir, settings):
        return jobs.backfill_staged_events(spark, data_dir, settings, f"{tmp_path}/out")

    events = [
        event(at=offset * MICROS_PER_DAY, country_code=offset) for offset in range(4)
    ]
    initial_dir = write_inputs(tmp_path / "first", web_events=events * 2)
    staged_events(spark, initial_dir, Settings(start_date=day(2)), f"{tmp_path}/out")
    data_dir = write_inputs(tmp_path / "later", web_events=events[:3])
    original_overwrite = backfill.overwrite_partitions
    country_param = Parameter("country_code", "int_value")
    settings = Settings(
        start_date=day(1), default_parameters=(country_param,), backfill_days=1
    )

    def overwrite_once_then_fail(*args, **kwargs):
        original_overwrite(*args, **kwargs)
        patch.setattr(
            backfill, "overwrite_partitions", Mock(side_effect=SimulatedFailure)
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(backfill, "overwrite_partitions", overwrite_once_then_fail)
        run_backfill(data_dir, settings)
    assert (
        "country_code" not in read_table(spark, f"{tmp_path}/out/staged_events").columns
    )
    backfilled_files = _list_parquet_files(
        tmp_path / f"out/staged_events/event_date={day(3)}"
    )

    assert_rows_equal(
        run_backfill(data_dir, settings).select("country_code"), [(1,), (2,), (3,)]
    )
    all_files = _list_parquet_files(tmp_path / "out")
    run_backfill(data_dir, settings)
    assert backfilled_files < all_files == _list_parquet_files(tmp_path / "out")


def test_models_require_only_materialized_parents_and_fail_without_them(
    spark, tmp_path
):
    data_dir = write_inputs(tmp_path / "in", web_events=[event(), event()] * 2)
    output_dir = f"{tmp_path}/stored"
    staged_events(spark, data_dir, output_dir=output_dir)
    assert session_facts(spark, output_dir).first().count_pageviews == 2

    mart_settings = Settings(models=("sessions_mart",))
    with pytest.raises(SchemaError, match="session_facts is missing"):
        jobs.build_stored_models(spark, output_dir, mart_settings)
    jobs.build_stored_models(
        spark, output_dir, Settings(models=("session_facts", "session_dim"))
    )
    assert_rows_equal(
        jobs.build_stored_models(spark, output_dir, mart_settings),
        [("sessions_mart", 1)],
    )
    with pytest.raises(SchemaError, match="login_count"):
        jobs.build_stored_models(
            spark,
            output_dir,
            dataclasses.replace(mart_settings, conversion_events=("login",)),
        )


def test_erasure_is_retryable_and_preserves_shared_devices_and_unaffected_partitions(
    spark, tmp_path
):
    erased = [
        event(client="own", user_id="leaving"),
        event(at=MICROS_PER_DAY, client="own", user_id=""),
        event(client="shared", user_id="leaving"),
        event(client=None, user_id="leaving"),
    ]
    retained = [
        event(client="shared", user_id="other"),
        event(at=2 * MICROS_PER_DAY, client="shared"),
        event(client=None),
    ]
    requests = [{"user_id": user_id} for user_id in ("leaving", "leaving", "", None)]
    expected_dir = write_inputs(
        tmp_path / "rest", web_events=retained, erasure_requests=requests
    )
    output_dir = str(tmp_path)
    staged_events(
        spark,
        write_inputs(tmp_path / "in", web_events=erased + retained),
        output_dir=output_dir,
    )
    jobs.build_stored_models(
        spark, output_dir, Settings(models=("session_facts_daily", "client_dim"))
    )
    unaffected_files = {
        file
        for file in _list_parquet_files(tmp_path)
        if file.parent.name.endswith(str(day(2)))
    }

    with _fail_before_storing("session_facts_daily"):
        jobs.erase_members(spark, expected_dir, output_dir)
    clients_df = jobs.erase_members(spark, expected_dir, output_dir)

    assert_rows_equal(
        clients_df.select("user_pseudo_id", "events", "session_days", "page_views"),
        [("shared", 2, 2, 2)],
    )
    for name in ("session_facts_daily", "client_dim"):
        assert_matches_sql(
            read_table(spark, f"{output_dir}/{name}"),
            get_sql_definition(name),
            expected_dir,
        )
    event_files = _list_parquet_files(tmp_path / "staged_events") | _list_parquet_files(
        tmp_path / "events_being_erased"
    )
    ids_in_files = [
        id_
        for file in event_files
        for id_ in pq.ParquetFile(file).read()["event_id"].to_pylist()
    ]
    assert sorted(ids_in_files) == [row["event_id"] for row in retained]
    assert len(unaffected_files) == 2 and unaffected_files <= _list_parquet_files(
        tmp_path
    )


def test_erasure_restores_partition_emptied_by_failed_overwrite(
    spark, tmp_path, monkeypatch
):
    retained_event = event(client="other")
    output_dir = f"{tmp_path}/stored"
    events = [event(client="own", user_id="leaving"), retained_event]
    requests = [{"user_id": "leaving"}]
    data_dir = write_inputs(
        tmp_path / "in", web_events=events, erasure_requests=requests
    )
    staged_events(spark, data_dir, output_dir=output_dir)
    jobs.build_stored_models(
        spark, output_dir, Settings(models=("session_facts_daily", "client_dim"))
    )

    def delete_files_then_fail(self, df, table):
        for file in _list_parquet_files(table.path):
            file.unlink()
        raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(refresh.Refresh, "store", delete_files_then_fail)
        jobs.erase_members(spark, data_dir, output_dir)
    clients_df = jobs.erase_members(spark, data_dir, output_dir)

    assert_rows_equal(
        clients_df.select("user_pseudo_id", "events", "session_days"), [("other", 1, 1)]
    )
    assert_rows_equal(
        read_table(spark, f"{output_dir}/staged_events").select("event_id"),
        [(retained_event["event_id"],)],
    )


@pytest.mark.parametrize(
    "broadcast_ids, shuffled_by_write", [(5, [0, 0]), (3, [0, 0, 0]), (2, [0, 23, 0])]
)
def test_erasure_shuffles_only_partitions_over_broadcast_limit(
    spark, tmp_path, monkeypatch, configure, broadcast_ids, shuffled_by_write
):
    erased = [
        event(at=offset * MICROS_PER_DAY, client="own", user_id="leaving")
        for offset in (0, 1, 2, 2, 2)
    ]
    retained = [event(at=i % 3 * MICROS_PER_DAY) for i in range(60)]
    output_dir = f"{tmp_path}/stored"
    data_dir = write_inputs(
        tmp_path / "in",
        web_events=erased + retained,
        erasure_requests=[{"user_id": "leaving"}],
    )
    staged_events(spark, data_dir, output_dir=output_dir)
    jobs.build_stored_models(
        spark, output_dir, Settings(models=("session_facts_daily", "client_dim"))
    )

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(erasure, "_BROADCAST_IDS", broadcast_ids, raising=False)
    with _track_event_write_shuffles() as shuffle_counts:
        jobs.erase_members(spark, data_dir, output_dir)

    remaining_df = read_table(spark, f"{output_dir}/staged_events").select(
        "event_id", "event_date"
    )
    assert_rows_equal(
        remaining_df, [(row["event_id"], row["event_date"]) for row in retained]
    )
    assert shuffle_counts == shuffled_by_write


def test_attribution_refresh_without_new_data_returns_same_rows(
    spark, messy_dir, tmp_path
):
    expected = to_sorted_rows(
        last_non_direct_daily(spark, messy_dir, output_dir=str(tmp_path))
    )
    assert_rows_equal(
        jobs.refresh_last_non_direct(spark, messy_dir, output_dir=str(tmp_path)),
        expected,
    )


def test_merged_batches_match_full_session_facts(spark, messy_dir, tmp_path):
    batch_ends = (day(-5), day(20), day(60), dt.date.max)
    for num_batches in (2, 4, 4):
        merged_df = jobs.merge_session_facts(
            spark,
            messy_dir,
            Settings(export_batch_ends=batch_ends[:num_batches]),
            str(tmp_path),
        )
    assert_matches_sql(
        merged_df.drop("first_batch", "last_batch"),
        get_sql_definition("session_facts"),
        messy_dir,
    )


def test_merge_applies_new_rows_in_open_batch_once_and_rejects_changed_boundaries(
    spark, tmp_path
):
    def append_and_merge(events, *batch_ends):
        add_file(tmp_path, "web_events", events)
        facts_df = jobs.merge_session_facts(
            spark, str(tmp_path), Settings(export_batch_ends=batch_ends), str(tmp_path)
        )
        return facts_df.select(
            "session_id", "count_pageviews", "first_batch", "last_batch"
        )

    batch_ends = (day(1), day(9))
    boundary_event = event(at=MICROS_PER_DAY)
    assert_rows_equal(
        append_and_merge([event(at=MICROS_PER_DAY - 1), boundary_event], *batch_ends),
        [(1, 2, 1, 2)],
    )
    assert_rows_equal(
        append_and_merge([boundary_event, event(at=MICROS_PER_DAY)], *batch_ends),
        [(1, 3, 1, 2)],
    )
    final_events = [
        event(at=2 * MICROS_PER_DAY),
        event(at=9 * MICROS_PER_DAY, session=2),
    ]
    assert_rows_equal(
        append_and_merge(final_events, *batch_ends, day(20)),
        [(1, 4, 1, 2), (2, 1, 3, 3)],
    )
    with pytest.raises(SettingsError, match="already merged"):
        append_and_merge([], day(0), *batch_ends, day(20))


def test_cost_file_overwritten_in_place_rebuilds_only_dependent_report(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in", web_events=[event()], campaign_report=[cost_row(spend=10.5)]
    )
    jobs.marts_full_build(spark, data_dir, output_dir=f"{tmp_path}/out")
    old_files = _list_parquet_files(tmp_path / "out")
    cost_file = tmp_path / "in/campaign_report.parquet/part-0000.parquet"
    old_size = cost_file.stat().st_size

    pq.write_table(arrow_table("campaign_report", [cost_row(spend=99.5)]), cost_file)
    jobs.marts_full_build(spark, data_dir, output_dir=f"{tmp_path}/out")
    assert cost_file.stat().st_size == old_size
    assert (
        read_table(spark, f"{tmp_path}/out/campaign_report_enriched").first().spend
        == 99.5
    )
    assert {
        file.parts[-3] for file in _list_parquet_files(tmp_path / "out") ^ old_files
    } == {"campaign_report_enriched"}


def test_build_resumes_after_failure_and_skips_completed_tables(
    spark, messy_dir, tmp_path, monkeypatch
):
    original_write_table = build.write_table

    def fail_during_mart_write(df, path, *layout):
        if path.endswith("sessions_mart_mapped"):
            original_write_table(df.limit(1), path, *layout)
            raise SimulatedFailure
        return original_write_table(df, path, *layout)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(build, "write_table", fail_during_mart_write)
        jobs.marts_full_build(spark, messy_dir, output_dir=str(tmp_path))
    staged_files = _list_parquet_files(tmp_path / "staged_events")

    jobs.marts_full_build(spark, messy_dir, output_dir=str(tmp_path))
    assert _list_parquet_files(tmp_path / "staged_events") == staged_files
    all_files = _list_parquet_files(tmp_path)

    built_tables = build.MartBuild(
        spark, presets.MAPPED_NAMES, messy_dir, str(tmp_path)
    ).run()
    assert _list_parquet_files(tmp_path) == all_files
    for name in set(built_tables) - {"staged_events"}:
        assert_matches_sql(built_tables[name], get_sql_definition(name), messy_dir)


def test_build_without_name_mapping_skips_ad_tables_and_detects_input_changes(
    spark, tmp_path
):
    for num_events in (1, 2):
        add_file(tmp_path, "web_events", [event(session=num_events)])
        counts = dict(
            jobs.marts_full_build(
                spark, str(tmp_path), Settings(), f"{tmp_path}/out"
            ).collect()
        )
        assert set(counts.values()) == {num_events}
    assert "sessions_mart" in counts and not any(
        "report" in name or "mappings" in name for name in counts
    )

    old_files = _list_parquet_files(tmp_path / "out")
    jobs.marts_full_build(
        spark, str(tmp_path), Settings(full_refresh=True), f"{tmp_path}/out"
    )
    assert _list_parquet_files(tmp_path / "out").isdisjoint(old_files)


def test_build_validates_inputs_and_settings_before_writing(spark, tmp_path):
    data_dir = write_inputs(tmp_path, web_events=[event()])
    with pytest.raises(SettingsError):
        jobs.marts_full_build(
            spark, data_dir, Settings(conversions_field="typo"), f"{tmp_path}/out"
        )
    invalid_table = arrow_table("campaign_report", []).drop("spend")
    pq.write_table(
        invalid_table, tmp_path / "campaign_report.parquet/part-0000.parquet"
    )
    with pytest.raises(SchemaError, match="campaign_report.spend"):
        jobs.marts_full_build(spark, data_dir, output_dir=f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
