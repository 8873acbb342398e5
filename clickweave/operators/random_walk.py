"""Weighted PageRank: the stationary distribution of a random walk with teleportation."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from clickweave.operators.lookups import null_safe_join
from clickweave.sources.scratch import materialize

# Number of power iterations run in one query plan before the results are materialized and extrapolated.
_STEPS_PER_PASS = 12
_STATE_KEY = ["id", "piece"]


def page_rank(
    nodes: DataFrame,
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    links_per_task: int = 2_000_000,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to a relative ``tolerance``. Scores sum to 1.

    ``links`` go from ``source`` to ``target``, and ``share`` is the link's fraction of the source's outgoing weight.
    Every teleport, including one from a dangling node, restarts the walk. Scores are therefore proportional to the
    expected visits between two teleports, which can be iterated without broadcasting a global sum in every step.

    The links are partitioned once, after which only the visits are shuffled. Each pass resumes from the combination of
    iterates with the smallest residual (reduced rank extrapolation), which roughly halves the number of iterations.
    """
    # Every iteration shuffles the nodes, so use numeric ids instead of names.
    nodes = materialize(nodes.withColumn("id", monotonically_increasing_id()), "nodes")
    transitions = materialize(
        _build_transitions(nodes, links, damping, links_per_task), "moves"
    )
    num_partitions = max(math.ceil(transitions.count() / links_per_task), 1)
    transitions = transitions.repartition(num_partitions, *_STATE_KEY).persist()
    visits = transitions.filter(isnotnull("jumps")).select(
        *_STATE_KEY, lit(1 / (1 - damping)).alias("visits")
    )
    try:
        while True:
            visits = _extrapolate_visits(
                materialize(
                    _run_power_iterations(visits, transitions, num_partitions), "visits"
                )
            )
            ranks = visits.filter(col("piece") == 0)
            total_visits, max_residual = ranks.agg(
                F.sum("visits"), F.max(F.abs("change"))
            ).first()
            if max_residual is None or max_residual / (1 - damping) <= tolerance:
                return nodes.join(ranks, "id").select(
                    "node", (col("visits") / lit(total_visits)).alias("score")
                )
    finally:
        transitions.unpersist()


def _build_transitions(
    nodes: DataFrame, links: DataFrame, damping: float, links_per_task: int
) -> DataFrame:
    """Build the transitions between (id, piece) states.

    Piece 0 is the node itself. The links of a node with a high out-degree are sharded across additional pieces.
    """
    shard_counts = links.groupBy("source").agg(
        ceil(count("*") / links_per_task).alias("pieces")
    )
    sources = (
        nodes.toDF("source", "id")
        .join(shard_counts, "source", "left")
        .fillna({"pieces": 1})
    )
    links = null_safe_join(
        null_safe_join(links, sources, ["source"]),
        nodes.toDF("target", "next_id"),
        ["target"],
    )
    states = sources.select(
        "id", explode(sequence(lit(0), col("pieces") - 1)).alias("piece")
    )
    main_shard, null = lit(0), lit(None)

    edges = links.select(
        "id",
        pmod(xxhash64("target"), "pieces"),
        "next_id",
        main_shard,
        links.share * damping,
        null,
    )
    fan_out = states.filter(col("piece") > 0).select(
        "id", main_shard, *_STATE_KEY, lit(1.0), null
    )
    # A zero-probability self-loop on each state adds the teleport term and carries earlier iterates forward.
    self_loops = states.select(
        *_STATE_KEY, *_STATE_KEY, lit(0.0), (col("piece") == 0).cast("double")
    )
    return (
        edges.union(fan_out)
        .union(self_loops)
        .toDF(*_STATE_KEY, "next_id", "next_piece", "chance", "jumps")
    )


def _run_power_iterations(
    visits: DataFrame, transitions: DataFrame, num_partitions: int
) -> DataFrame:
    """Run one pass of power iterations. ``trail`` holds each state's initial visits and those after each iteration."""
    step_names = [f"step_{step}" for step in range(_STEPS_PER_PASS + 1)]
    visits = visits.select(*_STATE_KEY, col("visits").alias(step_names[0]))
    for step, name in enumerate(step_names[1:], start=1):
        history = (
            expr(f"max({column}) FILTER (WHERE jumps IS NOT NULL) AS {column}")
            for column in step_names[:step]
        )
        inflow = (
            F.max("jumps") + F.sum(col(step_names[step - 1]) * col("chance"))
        ).alias(name)
        joined = transitions.join(
            visits.repartition(num_partitions, *_STATE_KEY).hint("shuffle_hash"),
            _STATE_KEY,
        )
        visits = joined.groupBy(
            joined.next_id.alias("id"), joined.next_piece.alias("piece")
        ).agg(*history, inflow)
    return visits.select(*_STATE_KEY, array(*step_names).alias("trail"))


def _extrapolate_visits(iterates: DataFrame) -> DataFrame:
    """Return ``visits`` as the weighted mean of the iterates that minimises the sum of squared relative ``change``."""
    history = col("trail")
    steps = range(_STEPS_PER_PASS)
    residuals = [
        (history[step + 1] - history[step])
        / greatest(history[_STEPS_PER_PASS], lit(1.0))
        for step in steps
    ]
    by_step = iterates.select(
        "trail", posexplode(array(*residuals)).alias("step", "change")
    ).groupBy("step")
    gram_matrix = sorted(
        by_step.agg(
            *(F.sum(col("change") * residual) for residual in residuals)
        ).collect()
    )
    gram_matrix = (
        np.array(gram_matrix)[:, 1:] if gram_matrix else np.eye(_STEPS_PER_PASS)
    )

    norms = np.sqrt(gram_matrix.diagonal()) + 1e-18
    weights = (
        np.linalg.solve(
            gram_matrix / np.outer(norms, norms) + 1e-13 * np.eye(len(norms)), 1 / norms
        )
        / norms
    )

    def weighted_mean(values: list[Column]) -> Column:
        return sum(
            weight * value
            for weight, value in zip((weights / weights.sum()).tolist(), values)
        )

    step_visits = [history[step + 1] for step in steps]
    return iterates.select(
        *_STATE_KEY,
        weighted_mean(step_visits).alias("visits"),
        weighted_mean(residuals).alias("change"),
    )
