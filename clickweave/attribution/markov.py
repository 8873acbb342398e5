"""Markov chain attribution: credit each channel by the drop in conversion probability when it is removed."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, count_distinct, count_if, grouping, struct

from clickweave.attribution.journeys import JOURNEY_KEY, is_channel_transition
from clickweave.sources.tables import small_table

_SCHEMA = "channel string, journeys bigint, removal_effect double, attributed_conversions double"
_NEGLIGIBLE_EFFECT = 1e-9


def compute_removal_effects(visits: DataFrame) -> DataFrame:
    """Compute each channel's journey count, removal effect and attributed conversions from ``journey_visits``.

    Spark aggregates the journeys into channel transition counts. The number of rows is bounded by the channel rules
    rather than the data volume, so the chain is a small linear system that can be solved on the driver.
    """
    counts = (
        visits.filter(is_channel_transition() | col("purchased"))
        .select(
            "channel",
            col("previous.channel").alias("origin"),
            "purchased",
            struct(*JOURNEY_KEY).alias("journey"),
        )
        .groupingSets([["channel", "origin"], ["channel"]], "channel", "origin")
        .agg(
            (grouping("origin") == 1).alias("is_total"),
            count("*").alias("moves"),
            count_if("purchased").alias("conversions"),
            count_distinct("journey").alias("journeys"),
        )
        .collect()
    )
    channel_totals = sorted(
        (row for row in counts if row.is_total), key=lambda row: row.channel
    )
    transitions = [
        row for row in counts if not row.is_total and row.origin != row.channel
    ]

    conversions = sum(row.conversions for row in channel_totals)
    if conversions:
        effects = _solve_removal_effects(channel_totals, transitions)
        attributions = zip(
            effects.tolist(), (conversions * effects / effects.sum()).tolist()
        )
    else:
        attributions = [(None, None)] * len(channel_totals)
    rows = [
        (row.channel, row.journeys, *values)
        for row, values in zip(channel_totals, attributions)
    ]
    return small_table(visits.sparkSession, rows, _SCHEMA)


def _solve_removal_effects(
    channel_totals: list[Row], transitions: list[Row]
) -> np.ndarray:
    """Solve the absorbing Markov chain for each channel's removal effect.

    Removing a channel loses only the paths that reach it and then convert, so one matrix inversion covers all channels.
    """
    start_state = len(channel_totals)
    states = {row.channel: state for state, row in enumerate(channel_totals)} | {
        None: start_state
    }
    transition_counts = np.zeros((start_state + 1, start_state + 1))
    for row in transitions:
        transition_counts[states[row.origin], states[row.channel]] = row.moves

    # A channel's outflow equals its inflow: every entry leads to another channel, a conversion or a drop-off.
    outflow = transition_counts.sum(axis=0)
    outflow[start_state] = transition_counts[start_state].sum()
    expected_visits = np.linalg.inv(
        np.eye(start_state + 1) - transition_counts / outflow[:, None]
    )
    conversion_prob = expected_visits @ (
        np.array([*(row.conversions for row in channel_totals), 0]) / outflow
    )
    reach_prob = expected_visits[start_state] / expected_visits.diagonal()
    effects = (reach_prob * conversion_prob / conversion_prob[start_state])[
        :start_state
    ]
    return np.where(effects < _NEGLIGIBLE_EFFECT, 0.0, effects)
