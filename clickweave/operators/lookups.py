"""Joins that tolerate key skew on the left side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when, xxhash64

from clickweave.sources.scratch import materialize


def null_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to ``df`` on ``keys``, treating nulls as equal, as ``groupBy`` does.

    No broadcast is forced: Spark broadcasts ``lookup`` only if it fits within the session's threshold. Otherwise,
    adaptive query execution (AQE) splits the skewed keys of ``df`` across tasks. AQE skips this optimisation when a
    join shares its partitioning with an upstream or downstream aggregation, which the null-safe keys prevent.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salted_null_key_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Left join on a key that may be mostly null. Null keys never match and are salted with ``spread_by``."""
    salted = df.withColumn(
        "_hash", when(isnull(key), xxhash64(*spread_by)).otherwise(xxhash64(key))
    )
    lookup = lookup.filter(isnotnull(key)).withColumn("_hash", xxhash64(key))
    return null_safe_join(salted, lookup, ["_hash", key]).drop("_hash")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this never forces a whole group into one task."""
    df = materialize(df, "group-rows")
    return null_safe_join(df, df.groupBy(*keys).agg(*aggregates), keys)
