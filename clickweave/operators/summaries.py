"""Skew-tolerant aggregation of events that may contain duplicates.

Deduplicating first would shuffle every event twice: once by id and once by group. Duplicates cannot change a first,
last, min or max, so these are aggregated directly from the scan, and each task emits one row per group regardless of
its size. Only events that are counted or summed are deduplicated, using a narrow projection.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from clickweave.functions.columns import as_column, named
from clickweave.functions.measures import total
from clickweave.functions.ordering import sortable_struct
from clickweave.sources.scratch import materialize

# Spark sorts by the first grouping column and compares the rest only on ties, so put the highest cardinality first.
_HIGH_CARDINALITY_KEYS = ("session_id", "user_pseudo_id", "transaction_id")


@dataclass(frozen=True)
class Measure:
    """An aggregate and the output columns derived from it."""

    term: Column
    """Per-event input expression, or null if the event does not contribute."""
    combine: Callable[[Column], Column]
    """Aggregate function applied to the terms. Also used to merge partial aggregates."""
    results: Callable[[Column], list[Column]]
    """Maps the aggregated value to the named output columns."""
    once_per: str | None = None
    """Deduplication key: the term counts once per value of this column. None if duplicates cannot affect the result."""


def summarize(
    events: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    has_repeats: bool = True,
) -> DataFrame:
    """Aggregate to one row per group, counting each event once. Already deduplicated events need only one shuffle."""
    return finalize_aggregates(
        merge_partial_aggregates(
            _prepare_aggregate_inputs(events, keys, measures, has_repeats),
            keys,
            measures,
        ),
        keys,
        measures,
    )


def summarize_by_grains(
    events: DataFrame,
    grains: Sequence[Sequence[str]],
    measures: Sequence[Measure],
    has_repeats: bool = True,
) -> list[DataFrame]:
    """Like ``summarize``, but for several grains, rolled up from a single aggregation of the events."""
    all_keys = list(dict.fromkeys(key for keys in grains for key in keys))
    partials = materialize(
        compute_partial_aggregates(events, all_keys, measures, has_repeats), "summary"
    )
    rollups = (
        (
            partials
            if len(keys) == len(all_keys)
            else merge_partial_aggregates(partials, keys, measures)
        )
        for keys in grains
    )
    return [
        finalize_aggregates(rollup, keys, measures)
        for rollup, keys in zip(rollups, grains)
    ]


def compute_partial_aggregates(
    events: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    has_repeats: bool = True,
) -> DataFrame:
    """Return the keys and ``partial_aggregate_columns`` of each group.

    Unlike final results, partial aggregates can be stored and merged later.
    """
    return merge_partial_aggregates(
        _prepare_aggregate_inputs(events, keys, measures, has_repeats), keys, measures
    )


def merge_partial_aggregates(
    partials: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Merge partial aggregates by ``keys``. They must come from disjoint sets of events."""
    if not measures:
        return partials.select(*keys).distinct()
    aggregates = (
        measure.combine(col(name)).alias(name)
        for name, measure in _measures_by_column(measures).items()
    )
    group_keys = dict.fromkeys(
        [*(key for key in _HIGH_CARDINALITY_KEYS if key in keys), *keys]
    )
    return partials.groupBy(*group_keys).agg(*aggregates)


def finalize_aggregates(
    partials: DataFrame, passthrough_columns: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Select ``passthrough_columns``, followed by the output columns derived from the partial aggregates."""
    results = (
        measure.results(col(name))
        for name, measure in _measures_by_column(measures).items()
    )
    return partials.select(
        *map(named, passthrough_columns),
        *(column for columns in results for column in columns),
    )


def partial_aggregate_columns(measures: Sequence[Measure]) -> list[str]:
    """Return the column names that ``compute_partial_aggregates`` uses for the measures."""
    return [f"_value_{index}" for index in range(len(measures))]


def min_value(name: str, value: Column | str) -> Measure:
    """Build a measure for the minimum non-null value."""
    return Measure(as_column(value), F.min, _alias_extractor(name))


def max_value(name: str, value: Column | str) -> Measure:
    """Build a measure for the maximum non-null value."""
    return Measure(as_column(value), F.max, _alias_extractor(name))


def first_event(
    fields: Mapping[str, Column | str],
    where: Column | None = None,
    otherwise: Mapping[str, str] | None = None,
) -> Measure:
    """Build a measure for the fields of the first event matching ``where``, including nulls.

    ``otherwise`` provides default values for when no event matches.
    """
    return Measure(
        sortable_struct(_alias_by_position(fields), where),
        F.min,
        _field_extractor(list(fields), otherwise or {}),
    )


def last_event(
    fields: Mapping[str, Column | str], where: Column | None = None
) -> Measure:
    """Build a measure for the fields of the last event matching ``where``, including nulls."""
    return Measure(
        sortable_struct(_alias_by_position(fields), where),
        F.max,
        _field_extractor(list(fields), {}),
    )


def first_non_null(name: str, value: Column | str) -> Measure:
    """Build a measure for the first non-null value."""
    return first_event({name: value}, where=isnotnull(value))


def last_non_null(name: str, value: Column | str) -> Measure:
    """Build a measure for the last non-null value."""
    return last_event({name: value}, where=isnotnull(value))


def count_events(name: str, where: Column) -> Measure:
    """Build a measure that counts the events matching ``where``."""
    return Measure(
        when(where, lit(1).cast("long")),
        total,
        _alias_extractor(name),
        once_per="event_id",
    )


def sum_events(name: str, value: Column | str) -> Measure:
    """Build a measure that sums a double column over the events. The result is null if all values are null."""
    return Measure(as_column(value), F.sum, _alias_extractor(name), once_per="event_id")


def count_distinct_values(name: str, column: str) -> Measure:
    """Build a measure that counts distinct non-null values. Partial counts with overlapping values cannot be merged."""
    return Measure(
        when(isnotnull(column), lit(1).cast("long")),
        total,
        _alias_extractor(name),
        once_per=column,
    )


def _prepare_aggregate_inputs(
    events: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    has_repeats: bool,
) -> DataFrame:
    terms_by_dedup_key: dict[str | None, dict[str, Column]] = {None: {}}
    for name, measure in _measures_by_column(measures).items():
        dedup_key = (
            measure.once_per if has_repeats or measure.once_per != "event_id" else None
        )
        terms_by_dedup_key.setdefault(dedup_key, {})[name] = measure.term.alias(name)

    inputs = events.select(*keys, *terms_by_dedup_key.pop(None).values())
    for column, terms in terms_by_dedup_key.items():
        deduplicated = events.select(
            col(column).alias("_once_per"), *keys, *terms.values()
        )
        deduplicated = (
            deduplicated.dropna(how="all", subset=list(terms))
            .distinct()
            .drop("_once_per")
        )
        inputs = inputs.unionByName(deduplicated, allowMissingColumns=True)
    return inputs


def _measures_by_column(measures: Sequence[Measure]) -> dict[str, Measure]:
    return dict(zip(partial_aggregate_columns(measures), measures))


def _alias_by_position(fields: Mapping[str, Column | str]) -> list[Column]:
    return [
        as_column(value).alias(f"field_{index}")
        for index, value in enumerate(fields.values())
    ]


def _alias_extractor(name: str) -> Callable[[Column], list[Column]]:
    return lambda value: [value.alias(name)]


def _field_extractor(
    names: Sequence[str], otherwise: Mapping[str, str]
) -> Callable[[Column], list[Column]]:
    def extract_field(event: Column, index: int, name: str) -> Column:
        value = event[f"field_{index}"]
        return (
            when(event.isNull(), otherwise[name]).otherwise(value)
            if name in otherwise
            else value
        )

    return lambda event: [
        extract_field(event, index, name).alias(name)
        for index, name in enumerate(names)
    ]
