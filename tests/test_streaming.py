"""Streams give the batch result, however the rows are ordered, repeated, cut into batches or interrupted."""

import dataclasses
import inspect
import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from clickweave import Settings
from clickweave.definitions import get_sql_definition
from clickweave.functions.times import MICROS_PER_DAY, MICROS_PER_MINUTE
from clickweave.streaming import jobs, runner
from tests.building import MIDNIGHT, add_file, arrow_table, entries, event, write_inputs
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.messy import generate_messy_tables

STREAMING_JOBS = [job for name, job in vars(jobs).items() if name.startswith("stream_")]


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_shuffled_batches_and_a_restart_give_the_batch_result(spark, tmp_path, job):
    tables = generate_messy_tables(seed=3)
    events = tables.pop("web_events")
    data_dir = write_inputs(tmp_path / "in", web_events=events[0::3], **tables)
    settings = dataclasses.replace(
        inspect.signature(job).parameters["settings"].default, files_per_batch=1
    )

    job(spark, data_dir, settings, str(tmp_path))
    add_file(data_dir, "web_events", events[1::3])
    add_file(data_dir, "web_events", events[2::3] + events[:100])
    assert_matches_sql(
        job(spark, data_dir, settings, str(tmp_path)),
        get_sql_definition(job.__name__),
        data_dir,
    )


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_a_batch_that_fails_halfway_and_again_at_its_end_counts_once(
    spark, tmp_path, monkeypatch, job
):
    write = DataFrameWriter.parquet
    data_dir = write_inputs(
        tmp_path, web_events=[event("purchase", at=MICROS_PER_MINUTE)]
    )

    def write_and_fail_at_the_table(writer, path):
        write(writer, path)
        if path.rpartition("/")[2].startswith("live_"):
            raise OSError("made-up failure")

    @contextmanager
    def fail_at_the_end():
        yield
        raise OSError("made-up failure")

    job(spark, data_dir, output_dir=data_dir)
    level = entries({"membership_level": 2})
    interrupted = [
        event(at=0, page_location="/?utm_id=1"),
        event("purchase", at=2 * MICROS_PER_MINUTE, user_properties=level),
    ]
    add_file(data_dir, "web_events", interrupted)
    failures = (DataFrameWriter, "parquet", write_and_fail_at_the_table), (
        runner,
        "scratch_scope",
        fail_at_the_end,
    )
    for failure in failures:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up failure"
        ):
            patch.setattr(*failure)
            job(spark, data_dir, output_dir=data_dir)

    add_file(data_dir, "web_events", interrupted)
    assert_matches_sql(
        job(spark, data_dir, output_dir=data_dir),
        get_sql_definition(job.__name__),
        data_dir,
    )


def test_a_stream_may_start_without_files_and_takes_in_an_old_one(spark, tmp_path):
    def page_views():
        table = jobs.stream_page_views_hourly(
            spark, str(tmp_path), output_dir=str(tmp_path)
        )
        return sum(row.page_views for row in table.collect())

    (tmp_path / "web_events.parquet").mkdir()
    assert page_views() == 0
    add_file(tmp_path, "web_events", [event()])
    assert page_views() == 1
    add_file(tmp_path, "web_events", [event()])
    os.utime(tmp_path / "web_events.parquet/part-0001.parquet", (1e9, 1e9))
    assert page_views() == 2


def test_a_late_file_loses_no_event_and_touches_only_the_ids_of_its_own_days(
    spark, tmp_path
):
    def page_views_after(*events):
        add_file(tmp_path, "web_events", events)
        return (
            jobs.stream_session_facts(spark, str(tmp_path), output_dir=str(tmp_path))
            .first()
            .count_pageviews
        )

    first = event(at=0)
    assert page_views_after(*[first, event(at=90 * MICROS_PER_DAY)] * 2000) == 2
    later_day = max(
        tmp_path.glob("live_sessions/seen_events/part=*"),
        key=lambda part: int(part.name[5:]),
    )
    for file in later_day.rglob("*.parquet"):
        # Corrupt on purpose: reading the ids of that day would fail.
        file.write_text("not Parquet")
    assert page_views_after(first, event(at=1)) == 3
    assert not (tmp_path / "live_sessions/_checkpoint/state").exists()


def test_a_file_that_lacks_a_column_stops_the_stream(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "with blank", web_events=[event()])
    incomplete = arrow_table("web_events", [event()]).drop("event_name")
    pq.write_table(incomplete, f"{data_dir}/web_events.parquet/part-0001.parquet")
    with pytest.raises(StreamingQueryException, match="event_name is missing"):
        jobs.stream_page_views_hourly(spark, data_dir)


def test_a_stream_with_a_trigger_keeps_running_until_it_is_stopped(spark, tmp_path):
    add_file(tmp_path, "web_events", [event()])
    folder = str(tmp_path)
    with ThreadPoolExecutor() as pool:
        running = pool.submit(
            jobs.stream_session_facts,
            spark,
            folder,
            Settings(trigger_seconds=1),
            folder,
        )
        try:
            _wait_for_path(tmp_path / "live_sessions/_checkpoint/commits/0")
            add_file(tmp_path, "web_events", [event()])
            _wait_for_path(tmp_path / "live_sessions/_checkpoint/commits/1")
        finally:
            for query in spark.streams.active:
                query.stop()
    assert running.result().first().count_pageviews == 2


def _wait_for_path(path, seconds=120):
    deadline = time.monotonic() + seconds
    while not path.exists():
        assert time.monotonic() < deadline, f"{path} did not appear"
        time.sleep(0.2)


def test_a_late_event_joins_two_visits(spark, tmp_path):
    def visits_after(*minutes):
        add_file(
            tmp_path,
            "web_events",
            [event(at=minute * MICROS_PER_MINUTE) for minute in minutes],
        )
        visits = jobs.stream_inactivity_visits(
            spark, str(tmp_path), output_dir=str(tmp_path)
        )
        return {
            ((row.start_timestamp - MIDNIGHT) // MICROS_PER_MINUTE, row.events)
            for row in visits.collect()
        }

    assert visits_after(10, 70, 101) == {(10, 1), (70, 1), (101, 1)}
    assert visits_after(40, 5) == {(5, 4), (101, 1)}


def test_a_landing_that_arrives_after_its_purchase_still_gets_the_credit(
    spark, tmp_path
):
    def credit_after(*events):
        add_file(tmp_path, "web_events", events)
        purchases = jobs.stream_purchase_attribution(
            spark, str(tmp_path), output_dir=str(tmp_path)
        )
        return purchases.select("event_id", "campaign_id")

    purchases = event("purchase", at=30 * MICROS_PER_DAY, event_id=-1), event(
        "purchase", at=30 * MICROS_PER_DAY + 1, event_id=-2
    )
    assert_rows_equal(credit_after(*purchases), [(-1, None), (-2, None)])
    assert_rows_equal(
        credit_after(event(at=0, page_location="/?utm_id=7")), [(-1, "7"), (-2, None)]
    )
