"""Tests for attribution: lookback window boundaries, and Markov removal effects against a brute-force reference."""

import numpy as np
import pytest

from clickweave import Settings
from clickweave.attribution import jobs, journeys, last_touch
from clickweave.definitions import get_sql_definition, prepend_sql_definitions
from clickweave.events.staging import read_events
from clickweave.functions.times import MICROS_PER_DAY
from clickweave.sessions import tables
from clickweave.sessions.channels import Channels
from tests.building import event, flat, write_inputs
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    to_sorted_rows,
    run_sql,
)


def _get_last_touch_sessions(spark, events, lookback_days=30):
    session_days_df = tables.summarize_session_days(flat(spark, events))
    return dict(
        last_touch.attribute_last_non_direct(session_days_df, lookback_days)
        .select("session_id", "touch_session_id")
        .collect()
    )


def test_lookback_window_is_inclusive_and_not_extended_by_direct_visits(spark):
    events = [
        event(at=0, session=1, source="g"),
        event(at=7 * MICROS_PER_DAY, session=2),
        event(at=7 * MICROS_PER_DAY + 1, session=3),
    ]
    assert _get_last_touch_sessions(spark, events, lookback_days=7) == {
        1: 1,
        2: 1,
        3: None,
    }


def test_tied_touches_self_attribute_and_direct_visits_use_highest_session_id(spark):
    events = [
        event(session=1),
        event(session=2, source="g"),
        event(session=3, source=""),
        event(session=4, client="d"),
    ]
    assert _get_last_touch_sessions(spark, events) == {1: 3, 2: 2, 3: 3, 4: None}


def test_conversion_paths_are_unchanged_when_built_in_small_chunks(spark, messy_dir):
    timelines = journeys.build_visit_timelines(
        read_events(spark, messy_dir), Channels.read(spark, messy_dir)
    )
    assert_matches_sql(
        journeys.conversion_paths(timelines, piece_length=2),
        get_sql_definition("conversion_paths"),
        messy_dir,
    )


def test_multi_touch_models_split_credit_for_single_journey(spark, tmp_path):
    source_by_day = {0: "too early", 1: "a", 8: "b", 15: "a", 22: "c"}
    events = [
        event(at=day_offset * MICROS_PER_DAY, session=day_offset, source=source)
        for day_offset, source in source_by_day.items()
    ]
    rules = [
        {"rule_order": rule_order, "channel": source, "source": source}
        for rule_order, source in enumerate("abc")
    ]
    purchase = event("purchase", 22 * MICROS_PER_DAY, session=22)
    data_dir = write_inputs(
        tmp_path, web_events=[*events, purchase], channel_rules=rules
    )
    weights = {
        "first_touch": (1.0, 0.0, 0.0),
        "last_touch": (0.0, 0.0, 1.0),
        "linear": (0.5, 0.25, 0.25),
        "position": (0.5, 0.1, 0.4),
        "time_decay": (5 / 15, 2 / 15, 8 / 15),
    }
    expected = [
        (model, channel, weight, 0.0)
        for model in weights
        for channel, weight in zip("abc", weights[model])
    ]
    assert_rows_equal(
        jobs.multi_touch_attribution(spark, data_dir, Settings(lookback_days=21)),
        expected,
    )


def _conversion_probability(paths, removed_channel=None):
    """Return the conversion probability by iterating the Markov chain to convergence.

    States are 0 (start), 1 (converted), 2 (not converted) or channel names.
    """
    state_index = {
        state: i for i, state in enumerate(dict.fromkeys([0, 1, 2, *sum(paths, [])]))
    }
    transitions = np.zeros((len(state_index), len(state_index)))
    transitions[1, 1] = transitions[2, 2] = 1
    for path in paths:
        for origin, target in zip(path, path[1:]):
            transitions[
                state_index[origin],
                2 if target == removed_channel else state_index[target],
            ] += (
                origin != target
            )
    return np.linalg.matrix_power(
        transitions / transitions.sum(axis=1, keepdims=True), 1 << 20
    )[0, 1]


@pytest.mark.parametrize("tables_fixture", ["medium_dir", "messy_dir"])
def test_markov_removal_effects_match_brute_force(spark, request, tables_fixture):
    data_dir = request.getfixturevalue(tables_fixture)
    query = """
        SELECT list(channel ORDER BY place), bool_or(purchase_count > 0)
        FROM journey_visits GROUP BY stream_id, user_pseudo_id, journey
    """
    journey_rows = to_sorted_rows(
        run_sql(prepend_sql_definitions(query, "journey_visits"), data_dir)
    )
    paths = [
        [0, *channels, 1 if converted else 2] for channels, converted in journey_rows
    ]
    channels = {
        channel for journey_channels, _ in journey_rows for channel in journey_channels
    }
    baseline_prob = _conversion_probability(paths)
    removal_effects = {
        channel: 1 - _conversion_probability(paths, channel) / baseline_prob
        for channel in channels
    }
    conversions_per_effect = sum(converted for _, converted in journey_rows) / sum(
        removal_effects.values()
    )

    expected = [
        (
            channel,
            sum(channel in path for path in paths),
            effect,
            effect * conversions_per_effect,
        )
        for channel, effect in removal_effects.items()
    ]
    assert_rows_equal(jobs.markov_attribution(spark, data_dir), expected)


def test_removal_effects_are_null_without_purchases(spark, tmp_path):
    result_df = jobs.markov_attribution(
        spark, write_inputs(tmp_path, web_events=[event()])
    )
    assert_rows_equal(result_df, [("Unassigned", 1, None, None)])


def test_purchases_are_grouped_by_full_days_since_touch(spark, tmp_path):
    events = [
        event(source="g", medium="cpc"),
        event("purchase", at=MICROS_PER_DAY - 1, session=2, event_value_in_usd=5.0),
        *(event("purchase", at=MICROS_PER_DAY, session=3) for _ in range(3)),
        event("purchase", client="never touched"),
    ]
    conversion_lag_df = jobs.days_to_purchase(
        spark, write_inputs(tmp_path, web_events=events * 2)
    )
    assert_rows_equal(
        conversion_lag_df, [("cpc", 0, 1, 5.0, 0.25), ("cpc", 1, 3, 0.0, 1.0)]
    )


def test_cross_device_touch_by_same_user_is_credited_within_lookback_window(
    spark, tmp_path
):
    events = [
        event(client="phone", user_id="m", source="g", medium="cpc"),
        event(
            "purchase",
            at=30 * MICROS_PER_DAY,
            client="laptop",
            user_id="m",
            event_value_in_usd=9.0,
        ),
        event("purchase", at=30 * MICROS_PER_DAY + 1, client="laptop", session=2),
        event("purchase", at=MICROS_PER_DAY, client="stranger", user_id=""),
    ]
    attribution_df = jobs.cross_device_attribution(
        spark, write_inputs(tmp_path, web_events=events)
    )
    assert_rows_equal(
        attribution_df, [("g", "cpc", 1, 9.0, 1), ("(direct)", "(none)", 2, 0.0, 0)]
    )
