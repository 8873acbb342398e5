"""Tests for retention, active clients and identity stitching, using hand-computed boundary cases."""

from clickweave.clients import jobs
from clickweave.functions.times import MICROS_PER_DAY
from tests.building import day, event, write_inputs
from tests.comparing import assert_rows_equal


def test_cohort_is_defined_by_first_session_week_and_channel(spark, tmp_path):
    events = [
        event(at=6 * MICROS_PER_DAY, source="g"),
        event(at=6 * MICROS_PER_DAY, session=2),
        event(at=7 * MICROS_PER_DAY, session=3),
        event(at=13 * MICROS_PER_DAY, session=4),
        event(client="one long session", source="g"),
        event(at=7 * MICROS_PER_DAY, client="one long session"),
    ]
    rules = [{"rule_order": 1, "channel": "Search", "source": "g"}]
    cohorts_df = jobs.retention_cohorts(
        spark, write_inputs(tmp_path, web_events=events, channel_rules=rules)
    )
    assert_rows_equal(
        cohorts_df, [(day(0), "Search", 0, 2, 2, 1.0), (day(0), "Search", 1, 1, 2, 0.5)]
    )


def test_active_clients_use_7_and_28_day_rolling_windows(spark, tmp_path):
    events = [
        event(),
        event(at=6 * MICROS_PER_DAY, client="d"),
        *(event(at=n * MICROS_PER_DAY, client=None) for n in (7, 27, 28, 34)),
    ]
    active_df = jobs.active_clients_rolling(
        spark, write_inputs(tmp_path, web_events=events * 2)
    )
    expected = {
        0: (1, 1, 1, 1.0),
        6: (1, 2, 2, 0.5),
        7: (0, 1, 2, 0.0),
        27: (0, 0, 2, 0.0),
        28: (0, 0, 1, 0.0),
    }
    assert_rows_equal(
        active_df,
        [
            ("s", day(offset), *row)
            for offset, row in (expected | {34: (0, 0, 0, None)}).items()
        ],
    )


def test_identity_stitching_links_transitively_by_member_id_not_cookie(spark, tmp_path):
    sign_ins = [
        ("s", "a", "m2"),
        ("s", "b", "m2"),
        ("s", "b", "m10"),
        ("t", "c", "m10"),
        ("t", "a", ""),
    ]
    sign_ins += [("s", "m2", None), ("s", None, "m0")]
    events = [
        event(client=client, stream_id=stream, user_id=member)
        for stream, client, member in sign_ins
    ]
    identities_df = jobs.identity_stitching(
        spark, write_inputs(tmp_path, web_events=events * 2)
    )
    linked_rows = [
        (stream, client, "m10", 3, 2) for stream, client in ("sa", "sb", "tc")
    ]
    assert_rows_equal(
        identities_df, [*linked_rows, ("t", "a", None, 1, 0), ("s", "m2", None, 1, 0)]
    )
