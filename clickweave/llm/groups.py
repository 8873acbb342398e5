"""Skew-tolerant aggregations, joins and row numbering over groups of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from clickweave.sources.scratch import materialize

MAX_BROADCAST_IDS = 4_000_000
"""Broadcast threshold, equivalent to 32 MB of 64-bit ids."""

MAX_SALTED_GROUPS = 65_536
"""Upper bound on salted groups: a group is salted only if it holds more than 1 / MAX_SALTED_GROUPS of all rows."""

_MIN_ROWS_PER_SALT = 64
_NUM_SUBGROUPS = 1024


def summarize_groups(
    df: DataFrame, key: str, *aggregates: Column, having: Column | str = "true"
) -> DataFrame:
    """Materialize the aggregates of each group that satisfies ``having``, and add its salt count as ``_salts``."""
    summaries = materialize(
        df.groupBy(key).agg(count("*").alias("_rows"), *aggregates).filter(having),
        "summaries",
    )
    (total_rows,) = summaries.agg(F.sum("_rows")).first()
    rows_per_salt = max((total_rows or 0) // MAX_SALTED_GROUPS + 1, _MIN_ROWS_PER_SALT)
    return summaries.withColumn("_salts", ceil(col("_rows") / rows_per_salt)).drop(
        "_rows"
    )


def join_summaries(
    df: DataFrame, summaries: DataFrame, key: str, extended: DataFrame | None = None
) -> DataFrame:
    """Inner-join ``df`` to ``summaries``, or to ``extended`` if given, using a salted join key.

    ``extended`` is ``summaries`` with additional columns. Each group is salted by ``doc_id`` in proportion to its
    size, so a group with a third of all rows spreads over up to 20,000 tasks, while small groups are not replicated.
    """
    skewed_keys = broadcast(summaries.filter(col("_salts") > 1).select(key, "_salts"))
    salt = pmod(xxhash64("doc_id"), coalesce("_salts", lit(1)))
    salted = df.join(skewed_keys, key, "left").withColumn("_salt", salt).drop("_salts")
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    replicated = (
        (summaries if extended is None else extended)
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    return salted.join(replicated, [key, "_salt"]).drop("_salt")


def with_group_row_number(
    df: DataFrame, key: str, identity: str, name: str
) -> DataFrame:
    """Add a consecutive, zero-based row number within each group, in a deterministic, mostly hash-based order.

    Groups are hashed into subgroups by ``identity``, so only a group's subgroup counts go through a single task.
    """
    df = materialize(
        df.withColumn("_part", pmod(xxhash64(identity), lit(_NUM_SUBGROUPS))), "parts"
    )
    running_count = F.sum("count").over(Window.partitionBy(key).orderBy("_part"))
    offsets = (
        df.groupBy(key, "_part")
        .count()
        .select(key, "_part", (running_count - col("count")).alias("_first"))
    )
    local_index = (
        row_number().over(Window.partitionBy(key, "_part").orderBy(identity)) - 1
    )
    return (
        df.join(offsets, [key, "_part"])
        .withColumn(name, col("_first") + local_index)
        .drop("_part", "_first")
    )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Broadcast ``ids`` if small enough, to avoid a shuffle join. Runs a count, so ``ids`` should be materialized."""
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
