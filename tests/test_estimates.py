"""Tests comparing estimates with exact results, including when client and URL cardinality exceeds sketch capacity."""

import itertools
from collections import Counter, defaultdict

import pytest

from clickweave.definitions import prepend_sql_definitions
from clickweave.estimates import audiences, jobs
from clickweave.functions.times import MICROS_PER_DAY
from clickweave.sources.tables import read_table
from tests.building import event, write_inputs
from tests.comparing import assert_rows_equal, to_sorted_rows, run_sql


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    def make_page_view(client_id, source):
        page = f"/{client_id.bit_length() if client_id % 3 else f'once-{client_id}-{source}'}?utm_id={source}"
        offset_micros = ord(source) % 3 * 7 * MICROS_PER_DAY
        return event(
            at=offset_micros,
            client=f"c{client_id}",
            session=ord(source),
            source=source,
            page_location=page,
        )

    clients_by_source = {
        "a": range(30_000),
        "b": range(20_000, 45_000),
        "c": range(44_000, 46_000),
    }
    views = [
        make_page_view(i, source)
        for source, client_ids in clients_by_source.items()
        for i in client_ids
    ]
    exit_events = [
        event("scroll", 7 * MICROS_PER_DAY + i**2, f"c{i}", ord("a"))
        for i in clients_by_source["a"]
    ]
    rules = [
        {"rule_order": order, "channel": source, "source": source}
        for order, source in enumerate(clients_by_source)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("crowded"),
        web_events=views + exit_events,
        channel_rules=rules,
    )


@pytest.fixture(params=["messy_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _run_exact_query(query, data_dir, *definition_names):
    return to_sorted_rows(
        run_sql(prepend_sql_definitions(query, *definition_names), data_dir)
    )


def test_campaign_reach(spark, data_dir, tmp_path):
    query = """
        SELECT campaign_id, week_start, count(*), count(DISTINCT (stream_id, user_pseudo_id))
        FROM (
            SELECT *, regexp_extract(landing_page_location, 'utm_id=([^&|?#]*)', 1) AS campaign_id,
                date_trunc('week', session_partition_date)::DATE AS week_start
            FROM session_dim_daily
        )
        WHERE campaign_id <> '' GROUP BY CUBE (campaign_id, week_start)
    """
    exact_reach = {
        row[:3]: row[3]
        for row in _run_exact_query(query, data_dir, "session_dim_daily")
    }
    estimates = to_sorted_rows(
        jobs.approx_campaign_reach(spark, data_dir, output_dir=str(tmp_path))
    )
    assert {row[:3]: row[3] for row in estimates} == pytest.approx(
        exact_reach, rel=0.04
    )
    assert_rows_equal(
        audiences.reach(read_table(spark, f"{tmp_path}/campaign_reach_sketches")),
        estimates,
    )


def test_channel_overlap(spark, data_dir):
    clients_by_channel = defaultdict(set)
    query = "SELECT channel, stream_id, user_pseudo_id FROM session_traffic_sources"
    for channel, *client_key in _run_exact_query(
        query, data_dir, "session_traffic_sources"
    ):
        clients_by_channel[channel].add(tuple(client_key))

    estimates = sorted(jobs.approx_channel_overlap(spark, data_dir).collect())
    assert [row[:2] for row in estimates] == list(
        itertools.combinations(sorted(clients_by_channel), 2)
    )
    for a, b, clients_a, clients_b, overlap in estimates:
        assert (clients_a, clients_b) == pytest.approx(
            (len(clients_by_channel[a]), len(clients_by_channel[b])), rel=0.04
        )
        assert overlap == pytest.approx(
            len(clients_by_channel[a] & clients_by_channel[b]),
            abs=0.02 * len(clients_by_channel[a] | clients_by_channel[b]),
        )
        assert 0 <= overlap <= min(clients_a, clients_b)


def test_session_quantiles(spark, data_dir):
    query = """
        SELECT stream_id, device, list(length ORDER BY length)
        FROM (
            SELECT stream_id, arg_min_null(device.category, place) AS device,
                max(event_timestamp) - min(event_timestamp) AS length
            FROM session_events GROUP BY stream_id, user_pseudo_id, session_id
        )
        GROUP BY ALL
    """
    exact_durations = {
        (stream, device): durations
        for stream, device, durations in _run_exact_query(
            query, data_dir, "session_events"
        )
    }
    for (
        stream,
        device,
        session_count,
        max_duration,
        *quantiles,
    ) in jobs.approx_session_quantiles(spark, data_dir).collect():
        durations = exact_durations.pop((stream, device))
        assert (session_count, max_duration) == (len(durations), durations[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            rank_errors = [
                abs(rank - probability * session_count)
                for rank, duration in enumerate(durations, 1)
                if duration == estimate
            ]
            assert min(rank_errors) <= 0.001 * session_count + 1
    assert not exact_durations


def test_frequent_pages(spark, data_dir):
    query = "SELECT stream_id, page_location FROM flat_events WHERE event_name = 'page_view'"
    view_counts = Counter(
        row
        for row in _run_exact_query(query, data_dir, "flat_events")
        if row[1] is not None
    )
    stream_totals = Counter(stream for stream, _ in view_counts.elements())

    estimates = jobs.approx_frequent_pages(spark, data_dir).collect()
    assert {row[:2] for row in estimates} >= {
        key
        for key, count in view_counts.items()
        if count >= 0.002 * stream_totals[key[0]]
    }
    for stream, url, stream_views, estimate in estimates:
        assert stream_views == stream_totals[stream]
        assert (
            abs(estimate - view_counts[stream, url])
            <= 0.001 * stream_views
            <= view_counts[stream, url]
        )
