"""Tests for page facts on hand-computed cases, and for page importance against the exact PageRank solution."""

import numpy as np
import pytest

from clickweave import Settings
from clickweave.definitions import get_sql_definition
from clickweave.functions.times import MICROS_PER_HOUR
from clickweave.pages.jobs import page_facts, page_importance, page_user_conversions
from tests.building import day, event, write_inputs
from tests.comparing import assert_rows_equal, to_sorted_rows, run_sql


def test_page_importance_matches_exact_page_rank(spark, messy_dir):
    transitions = to_sorted_rows(
        run_sql(get_sql_definition("page_transitions"), messy_dir)
    )
    pages = sorted({from_page for from_page, *_ in transitions})
    adjacency = np.zeros((len(pages), len(pages)))
    for from_page, to_page, transition_count, *_ in transitions:
        if to_page is not None:
            adjacency[pages.index(from_page), pages.index(to_page)] = transition_count
    weights = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    damped_transitions = 0.85 * weights / weights.sum(axis=1, keepdims=True)
    exact_scores = np.linalg.solve(
        np.eye(len(pages)) - damped_transitions.T,
        np.full(len(pages), 0.15 / len(pages)),
    )

    actual = sorted(page_importance(spark, messy_dir).collect())
    assert [row[:3] for row in actual] == list(
        zip(pages, adjacency.sum(axis=0), adjacency.sum(axis=1))
    )
    assert [row.score for row in actual] == pytest.approx(exact_scores, rel=2e-7)


def test_page_facts_aggregate_hourly_and_count_only_clients_with_page_views(
    spark, tmp_path
):
    events = [
        event(page_location="/", entrances=1),
        event(at=MICROS_PER_HOUR - 1, client=None, page_location="/", entrances=2),
        event("purchase", client="buyer", page_location="/"),
        event("download", page_location="/"),
        event("purchase", at=MICROS_PER_HOUR),
    ]
    facts_df = page_facts(spark, write_inputs(tmp_path, web_events=events * 2))
    assert_rows_equal(
        facts_df, [("/", day(0), 0, 2, 1, 1, 1), (None, day(0), 1, 0, 0, 0, 1)]
    )


def test_counts_configured_conversions_per_page_and_user(spark, tmp_path):
    events = [
        event("sign_up", page_location="/"),
        event("sign_up", client=None),
        event("purchase", client="d"),
    ]
    settings = Settings(conversion_events=("sign_up", "never sent"))
    conversions_df = page_user_conversions(
        spark, write_inputs(tmp_path, web_events=events * 2), settings
    )
    result_df = conversions_df.select(
        "level", "page_location", "user_pseudo_id", "sign_up_count", "never sent_count"
    )
    page_rows = [("page", "/", None, 1, 0), ("page", None, None, 1, 0)]
    assert_rows_equal(
        result_df, [*page_rows, ("user", None, "c", 1, 0), ("user", None, "d", 0, 0)]
    )
