"""Array expressions that keep processing time near-linear in document length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    concat,
    element_at,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)

_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan of an integer array, starting from 0. Element ``i`` aggregates the values before ``i``.

    Appending copies the array, so the result is built in blocks.
    """

    def append_value(acc: Column, value: Column) -> Column:
        return concat(acc, array(combine(element_at(acc, -1), value)))

    def append_block(acc: Column, start: Column) -> Column:
        block = aggregate(
            F.slice(values, start + 1, _BLOCK), F.slice(acc, -1, 1), append_value
        )
        return concat(acc, F.slice(block, 2, _BLOCK))

    block_starts = sequence(lit(0), size(values), lit(_BLOCK))
    return aggregate(block_starts, array(lit(0)).cast("array<int>"), append_block)


def count_below(sorted_values: Column, target: Column) -> Column:
    """Count the elements of an ascending array that are less than ``target``, using binary search."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_values, candidate - 1) < target, candidate).otherwise(
            count
        )

    highest_bit = log2(size(sorted_values) + 1).cast("int")
    return aggregate(sequence(highest_bit, lit(0), lit(-1)), lit(0), advance)
