"""Size-balanced sharding with longest-processing-time (LPT) scheduling (Graham, 1969).

Groups of rows that must be co-located are assigned, largest first, to the least loaded shard. Groups of equal size are
interchangeable, so the heap runs on the size histogram and only determines how many groups of each size a shard gets.
Spark then assigns the individual groups. The result matches standard LPT, and groups totaling n bytes have fewer than
sqrt(2n) distinct sizes.
"""

from __future__ import annotations

import bisect
import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, struct, xxhash64

from clickweave.llm.arrays import count_below
from clickweave.llm.groups import (
    join_summaries,
    with_group_row_number,
    summarize_groups,
)
from clickweave.operators.lookups import null_safe_join
from clickweave.sources.scratch import materialize
from clickweave.sources.tables import write_table


class ShardLoadHeap:
    """A min-heap of shards ordered by load, with ties broken by lowest shard ID."""

    def __init__(self, shards: int) -> None:
        self._heap = [(0, shard) for shard in range(shards)]

    def place(self, size: int, count: int) -> Counter[int]:
        """Assign each of ``count`` equal-sized groups to the least loaded shard, and return the count per shard."""
        assigned = self._fill_up(size, count) if count > len(self._heap) else Counter()
        for _ in range(count - assigned.total()):
            load, shard = self._heap[0]
            heapq.heapreplace(self._heap, (load + size, shard))
            assigned[shard] += 1
        return assigned

    def _fill_up(self, size: int, count: int) -> Counter[int]:
        """Bulk-assign most groups by filling all shards to the highest load level reachable with ``count`` groups."""

        def allocate(level: int) -> Counter[int]:
            return Counter(
                {
                    shard: -((load - level) // size)
                    for load, shard in self._heap
                    if load < level
                }
            )

        levels = range(self._heap[0][0], self._heap[0][0] + size * count + 1)
        assigned = allocate(
            levels[
                bisect.bisect_right(
                    levels, count, key=lambda level: allocate(level).total()
                )
                - 1
            ]
        )
        self._heap = sorted(
            (load + size * assigned[shard], shard) for load, shard in self._heap
        )
        return assigned


def assign_shards(
    documents: DataFrame,
    shards: int,
    group_key: Column,
    size: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``shard``, contiguous ``slot`` within the shard, and ``extra_cols``.

    Rows with the same ``group_key``, including duplicates, share a shard, and null keys form a single group. Shard
    loads differ by at most the size of one group. A size that is null or below 1 is treated as 1. Equal-sized groups
    and the rows within a shard are ordered by hash. A null ``doc_id`` is preserved.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    rows = documents.select(
        col("doc_id").cast("long"),
        struct(group_key.alias("value")).alias("group"),
        greatest(size.cast("long"), lit(1)).alias("size"),
        struct(lit(True).alias("_filler"), *extra_cols).alias("carried"),
    )
    rows = materialize(rows, "sized-rows")
    groups = summarize_groups(rows, "group", F.sum("size").alias("group_size"))

    ranked = with_group_row_number(groups, "group_size", identity="group", name="rank")
    planned = null_safe_join(
        ranked,
        materialize(_plan_shard_assignments(groups, shards), "schedule"),
        ["group_size"],
    )
    shard = col("shards")[count_below(col("last_ranks"), col("rank"))]
    assigned = join_summaries(
        rows,
        groups,
        "group",
        extended=planned.select("group", "_salts", shard.alias("shard")),
    )
    numbered = with_group_row_number(
        assigned.drop("group"), "shard", identity="doc_id", name="slot"
    )
    return numbered.select("doc_id", "size", "shard", "slot", "carried.*").drop(
        "_filler"
    )


def write_shards(
    documents: DataFrame, path: str, shards: int, group_key: Column, size: Column
) -> DataFrame:
    """Write each row as a ``document`` struct with its ``slot``, partitioned by the ``shard`` from ``assign_shards``.

    Each file holds a sorted, contiguous range of slots, so multiple tasks can write the same shard.
    """
    join_key = struct("doc_id", xxhash64("*")).alias("identity")
    assignments = assign_shards(documents, shards, group_key, size, join_key)
    payloads = documents.select(join_key, struct("*").alias("document")).dropDuplicates(
        ["identity"]
    )
    rows = null_safe_join(assignments, payloads, ["identity"]).select(
        "shard", "slot", "document"
    )
    sorted_rows = rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return write_table(sorted_rows, path, ["shard"], arranged=True)


def _plan_shard_assignments(groups: DataFrame, shards: int) -> DataFrame:
    """Return the target ``shards`` for each group size, and the last group rank assigned to each of them."""

    def schedule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_heap = ShardLoadHeap(shards)
        for batch in batches:
            plans = list(
                map(
                    load_heap.place,
                    batch["group_size"].to_pylist(),
                    batch["count"].to_pylist(),
                )
            )
            yield pa.record_batch(
                {
                    "group_size": batch["group_size"],
                    "shards": pa.array(
                        [list(plan) for plan in plans], pa.list_(pa.int32())
                    ),
                    "last_ranks": [
                        [total - 1 for total in accumulate(plan.values())]
                        for plan in plans
                    ],
                }
            )

    histogram = (
        groups.groupBy("group_size")
        .count()
        .repartition(1)
        .sortWithinPartitions(desc("group_size"))
    )
    return histogram.mapInArrow(
        schedule, "group_size long, shards array<int>, last_ranks array<long>"
    )
