"""Tests that operators match brute-force results and distribute skewed keys across tasks."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    least,
    lit,
    sha1,
    spark_partition_id,
    when,
)

from clickweave.operators import summaries
from clickweave.operators.components import connected_components
from clickweave.operators.lookups import (
    null_safe_join,
    salted_null_key_join,
    with_group_totals,
)
from clickweave.operators.random_walk import page_rank
from clickweave.operators.repeats import (
    deduplicate_events,
    deduplicate_by_day,
    deduplicate_with_bitmap,
)
from clickweave.operators.timelines import SLICE, Timelines
from clickweave.sources.tables import small_table
from tests.building import day, event, flat, make_input_df
from tests.comparing import assert_rows_equal, executed_plan


@pytest.mark.parametrize("has_repeats", [True, False])
def test_summarize_counts_each_event_once_regardless_of_id(spark, has_repeats):
    ids = [-(1 << 63), -1, 0, 1, 1 << 31, 1 << 62]
    events = [
        event(at=-age, session=age % 2, event_id=id_, event_value_in_usd=1.5)
        for age, id_ in enumerate(ids)
    ]
    measures = [
        summaries.count_events("events", lit(True)),
        summaries.sum_events("value", "event_value_in_usd"),
        summaries.count_distinct_values("sessions", "session_id"),
        summaries.first_non_null("first", "event_id"),
        summaries.last_non_null("url", "page_location"),
    ]
    events_df = flat(spark, events * 3 if has_repeats else events)
    assert_rows_equal(
        summaries.summarize(events_df, ["stream_id"], measures, has_repeats),
        [("s", 6, 9.0, 2, 1 << 62, None)],
    )


def test_summarize_excludes_wide_columns_from_deduplication_shuffle(spark):
    measures = [
        summaries.first_non_null("url", "page_location"),
        summaries.count_events("events", lit(True)),
    ]
    plan = executed_plan(
        summaries.summarize(flat(spark, [event(), event()]), ["stream_id"], measures)
    )
    dedup_aggregates = [
        line
        for line in plan.splitlines()
        if "Aggregate" in line and "_once_per" in line
    ]
    assert dedup_aggregates and not any("_value_0" in line for line in dedup_aggregates)


def test_deduplicate_events_preserves_nested_columns(spark):
    events = [event(items=None), event(items=[]), event(items=[None, {"price": -0.0}])]
    deduplicated_df = deduplicate_events(
        make_input_df(spark, "web_events", events * 2)
    ).orderBy("event_id")
    assert repr(deduplicated_df.collect()) == repr(
        make_input_df(spark, "web_events", events).collect()
    )


def test_deduplicate_events_drops_duplicates_before_shuffle(spark):
    plan = executed_plan(
        deduplicate_events(make_input_df(spark, "web_events", [event()] * 100))
    )
    assert "Partial" in plan.split("Exchange")[1]


@pytest.mark.parametrize("copies_of_one, shuffles", [(1, 1), (1500, 2)])
def test_deduplicate_by_day_splits_large_days_and_shuffles_twice_only_for_hot_keys(
    spark, copies_of_one, shuffles
):
    events = [event() for _ in range(3000)]
    events_df = make_input_df(
        spark, "web_events", events + events[:100] + events[:1] * copies_of_one
    )
    deduplicated_df = deduplicate_by_day(events_df, events_per_file=200).select(
        "event_id", spark_partition_id().alias("task")
    )
    assert_rows_equal(
        deduplicated_df.select("event_id"), [(row["event_id"],) for row in events]
    )
    assert executed_plan(deduplicated_df).count("Exchange") == shuffles
    assert (
        deduplicated_df.groupBy("task").count().agg(F.max("count")).first()[0]
        < len(events) / 3
    )


def test_deduplicate_by_day_scales_tasks_with_event_count_regardless_of_shuffle_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2500k"})
    event_date = date_add(lit(day(0)), least(col("id") % 50, lit(20)).cast("int"))
    events_df = spark.range(200_000).select(
        col("id").alias("event_id"), event_date.alias("event_date")
    )
    partition_sizes = [
        size
        for _, size in deduplicate_by_day(events_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 10_500


@pytest.mark.parametrize("bitmap_words", [1, 1 << 20])
def test_deduplicate_with_bitmap_is_exact_despite_bit_collisions(spark, bitmap_words):
    events = [
        event(event_id=id_, items=[None, {"price": -0.0}])
        for id_ in (-(1 << 63), *range(-100, 100), 1 << 62)
    ]
    events_df = make_input_df(
        spark, "web_events", events + events[::5] + events[:1] * 300
    )
    deduplicated_df = deduplicate_with_bitmap(events_df, bitmap_words).orderBy(
        "event_id"
    )
    assert repr(deduplicated_df.collect()) == repr(
        make_input_df(spark, "web_events", events).collect()
    )


def _first_non_null(values):
    return next((value for value in values if value is not None), None)


@pytest.mark.parametrize("filled", [0.5, 0.002])
def test_finds_previous_and_next_non_null_values_across_slices(spark, filled):
    rng = random.Random(3)
    keys = ["hot"] * 1500 + [None] * 500 + [f"k{i % 200}" for i in range(1000)]
    rows = [
        (key, 0, position, position if rng.random() < filled else None)
        for position, key in enumerate(keys)
    ]
    df = small_table(
        spark,
        rng.sample(rows, len(rows)),
        "key string, time bigint, place bigint, value bigint",
    )

    timelines = Timelines.cut(df, ["key"], ["time", "place"])
    result_df = timelines.with_neighbours(
        previous={"before": "value"}, following={"after": "value"}
    )

    expected = []
    for key in set(keys):
        positions, values = zip(
            *(
                (position, value)
                for row_key, _, position, value in rows
                if row_key == key
            )
        )
        for index, position in enumerate(positions):
            expected.append(
                (
                    position,
                    _first_non_null(reversed(values[:index])),
                    _first_non_null(values[index + 1 :]),
                )
            )
    assert_rows_equal(result_df.select("place", "before", "after"), expected)
    # Half the rows share one key and timestamp, but each window partition must hold under a quarter of all rows.
    assert (
        timelines.rows.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
        < len(rows) / 4
    )


def test_null_safe_join_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = when(col("id") % 3 > 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(60_000).select(
        skewed_key, sha1(col("id").cast("string")).alias("text")
    )
    lookup_df = spark.range(60_000).groupBy(col("id").alias("key")).count()
    totals_df = (
        null_safe_join(df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.max("text"), F.sum("count"))
    )
    assert "skew=true" in executed_plan(totals_df)


def test_salted_join_leaves_null_keys_unmatched_and_spreads_them_across_partitions(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(1000).withColumn("key", when(col("id") < 10, "a"))
    lookup_df = small_table(spark, [("a", 1), (None, 2)], "key string, value bigint")
    joined_df = salted_null_key_join(df, lookup_df, "key", spread_by=["id"])
    assert_rows_equal(joined_df.groupBy("value").count(), [(1, 10), (None, 990)])
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 250
    )


def test_group_totals_treat_null_as_a_group(spark):
    df = small_table(
        spark, [("a", 1), (None, 2), (None, 3), ("", 4)], "key string, value bigint"
    )
    totals_df = with_group_totals(df, ["key"], F.sum("value"))
    assert_rows_equal(totals_df, [("a", 1, 1), (None, 2, 5), (None, 3, 5), ("", 4, 4)])


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    edges_df = small_table(
        spark, [*chain, *star, *star, (2000, 2000)], "a bigint, b bigint"
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
    )
    assert_rows_equal(
        components_df.drop("component"), [(0, 300, 301), (1000, 1199, 200)]
    )


def test_page_rank_matches_stationary_distribution(spark):
    rng = np.random.default_rng(5)
    weights = rng.integers(1, 9, (30, 30)) * (rng.random((30, 30)) < 0.1)
    # A dangling node, a node that links only to itself, and two nodes that link only to each other.
    weights[:4] = 0
    weights[1, 1] = weights[2, 3] = weights[3, 2] = 1
    # A hub whose outgoing edges are split across several tasks.
    weights[4] = 1
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 30
    )
    exact_scores = np.linalg.solve(
        np.eye(30) - 0.85 * transition_matrix.T, np.full(30, 0.15 / 30)
    )

    edges = [
        (source, target, transition_matrix[source, target])
        for source, target in np.argwhere(weights).tolist()
    ]
    edges = small_table(spark, edges, "source bigint, target bigint, share double")
    scores = (
        page_rank(spark.range(30).toDF("node"), edges, links_per_task=20)
        .orderBy("node")
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx(exact_scores, rel=2e-7)
