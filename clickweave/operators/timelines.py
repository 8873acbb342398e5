"""Skew-tolerant lag and lead over the ordered rows of a key.

A window partitioned by client alone would put a hot client into a single task. The rows are therefore first
range-partitioned into slices by key and sort order. Nearly every key stays in one slice, while a hot key is split in
proportion to its share of the data, however its rows are distributed over time. Windows run per key and slice, and
boundary values are propagated across slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    spark_partition_id,
    xxhash64,
)

from clickweave.functions.ordering import first_row, last_row
from clickweave.operators.lookups import null_safe_join
from clickweave.sources.scratch import materialize

SLICE = "_slice"
_KEY_HASH = "_key_hash"


@dataclass(frozen=True)
class Timelines:
    """Rows with a ``SLICE`` column that is non-decreasing in each key's sort order."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def cut(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Timelines:
        """Range-partition ``df`` into slices. The ``order`` columns must uniquely identify a row within its key.

        Range boundaries are sampled, so the slices are materialized to keep them stable across later steps and retries.
        """
        partitioned = df.withColumn(_KEY_HASH, xxhash64(*keys)).repartitionByRange(
            _KEY_HASH, *order
        )
        return cls(
            materialize(
                partitioned.withColumn(SLICE, spark_partition_id()), "timelines"
            ),
            keys,
            order,
        )

    @property
    def window(self) -> WindowSpec:
        """Window over the ordered rows of one key within one slice."""
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order)

    @property
    def slice_keys(self) -> list[str]:
        """Partition columns of ``window``. Grouping by them afterwards needs no additional shuffle."""
        return [_KEY_HASH, *self.keys, SLICE]

    def with_neighbours(
        self,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add the previous (lag) or next (lead) non-null value of a column within each key, across all slices.

        Both arguments map output column names to source column names.
        """
        previous, following = previous or {}, following or {}
        window_exprs = {
            name: F.expr(f"lag({column}) ignore nulls")
            for name, column in previous.items()
        }
        window_exprs |= {
            name: F.expr(f"lead({column}) ignore nulls")
            for name, column in following.items()
        }
        df = self.rows.withColumns(
            {name: expr.over(self.window) for name, expr in window_exprs.items()}
        )

        split_key_hashes = self._cut_key_hashes()
        if not split_key_hashes:
            return df
        # Only a slice's first and last keys can be split, so this broadcasts at most two rows per shuffle partition.
        boundary_values = broadcast(
            self._across_slices(split_key_hashes, previous, following)
        )
        filled_columns = {
            name: coalesce(name, f"_across_{name}") for name in window_exprs
        }
        df = null_safe_join(df, boundary_values, [*self.keys, SLICE]).withColumns(
            filled_columns
        )
        return df.drop(*(f"_across_{name}" for name in window_exprs))

    def _cut_key_hashes(self) -> list[int]:
        bounds = sorted(
            self.rows.groupBy(SLICE).agg(F.min(_KEY_HASH), F.max(_KEY_HASH)).collect()
        )
        return sorted(
            {
                last
                for (_, _, last), (_, first, _) in zip(bounds, bounds[1:])
                if last == first
            }
        )

    def _across_slices(
        self,
        split_key_hashes: list[int],
        previous: Mapping[str, str],
        following: Mapping[str, str],
    ) -> DataFrame:
        slice_window = Window.partitionBy(*self.keys).orderBy(SLICE)

        def get_boundary_value(agg_func, column: str) -> Column:
            return agg_func(
                col(column).alias("value"), where=isnotnull(column), order=self.order
            )["value"]

        boundary_aggs = [
            get_boundary_value(last_row, column).alias(name)
            for name, column in previous.items()
        ]
        boundary_aggs += [
            get_boundary_value(first_row, column).alias(name)
            for name, column in following.items()
        ]
        window_exprs = {name: F.expr(f"lag({name}) ignore nulls") for name in previous}
        window_exprs |= {
            name: F.expr(f"lead({name}) ignore nulls") for name in following
        }
        cross_slice_columns = [
            expr.over(slice_window).alias(f"_across_{name}")
            for name, expr in window_exprs.items()
        ]
        split_rows = self.rows.filter(col(_KEY_HASH).isin(split_key_hashes))
        return (
            split_rows.groupBy(*self.keys, SLICE)
            .agg(*boundary_aggs)
            .select(*self.keys, SLICE, *cross_slice_columns)
        )
