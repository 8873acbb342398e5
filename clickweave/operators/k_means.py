"""Deterministic k-means that is independent of row order and partitioning.

Spark's built-in estimator samples its initial centres by row position, so reruns can produce different clusters. Here
they are initialised from a coarse histogram of all points. This also starts Lloyd's algorithm close to convergence,
which saves most iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    width_bucket,
)

# Histogram cells per dimension. Each is half a standard deviation wide, except the outer two, which hold the tails.
_GRID_CELLS = 12
_NUM_INITS = 8


def k_means(
    points: DataFrame, num_clusters: int, tolerance: float = 0.02
) -> np.ndarray:
    """Fit up to ``num_clusters`` centres to low-dimensional, standardised points.

    Iterates until every centre coordinate changes by less than ``tolerance``.
    """
    buckets = [
        width_bucket(column, lit(-2.5), lit(2.5), _GRID_CELLS - 2)
        for column in points.columns
    ]
    centres = _init_centres(*_collect_group_stats(points, buckets), num_clusters)
    while True:
        _, new_centres = _collect_group_stats(
            points, [nearest_centre(points.columns, centres)]
        )
        if (
            new_centres.shape == centres.shape
            and np.abs(new_centres - centres).max() < tolerance
        ):
            return new_centres
        centres = new_centres


def nearest_centre(columns: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index of the centre closest to the point given by ``columns``."""
    point = [col(column) for column in columns]
    distances = array(
        *(
            sum((x - coord) ** 2 for x, coord in zip(point, centre))
            for centre in centres.tolist()
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _collect_group_stats(
    points: DataFrame, keys: Sequence[Column]
) -> tuple[np.ndarray, np.ndarray]:
    stats = np.array(
        sorted(
            points.groupBy(*keys).agg(count("*"), *map(avg, points.columns)).collect()
        )
    )
    return stats[:, len(keys)], stats[:, len(keys) + 1 :]


def _init_centres(
    cell_counts: np.ndarray, cell_means: np.ndarray, num_clusters: int
) -> np.ndarray:
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None] - centres) ** 2).sum(axis=2)

    def inertia(centres: np.ndarray) -> float:
        return cell_counts @ squared_distances(centres).min(axis=1)

    def cluster_cells() -> np.ndarray:
        centres = cell_means[:0]
        sampling_weights = cell_counts
        while len(centres) < min(num_clusters, len(cell_means)):
            centres = np.vstack(
                [
                    centres,
                    rng.choice(cell_means, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = cell_counts * squared_distances(centres).min(axis=1)
        while True:
            assignments = squared_distances(centres).argmin(axis=1)
            member_weights = (
                assignments == np.unique(assignments)[:, None]
            ) * cell_counts
            new_centres = (
                member_weights @ cell_means / member_weights.sum(axis=1, keepdims=True)
            )
            if inertia(new_centres) >= inertia(centres):
                return new_centres
            centres = new_centres

    return min((cluster_cells() for _ in range(_NUM_INITS)), key=inertia)
