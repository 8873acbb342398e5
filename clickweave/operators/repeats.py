"""Event deduplication. Rows with the same ``event_id`` are exact duplicates, so any one of them can be kept."""

from __future__ import annotations

import math
import re
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    pmod,
    rand,
    when,
    xxhash64,
)

# Sampling this many ids per file is enough to detect a hot event whose duplicates would fill a file.
_HOT_ID_SAMPLES_PER_FILE = 100

# Approximate compressed shuffle size of an event, including its arrays. It is six times larger during a sort.
_SHUFFLED_EVENT_BYTES = 256
_MIN_EVENTS_PER_PARTITION = 10_000

# The bitmap of duplicate ids is broadcast, so it is capped at this many 64-bit words regardless of the event count.
_BITMAP_WORDS = 1 << 20


def distinct_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``event_id`` and the given flat columns once per event. Only these are shuffled, in a hash aggregate."""
    return events.select("event_id", *columns).distinct()


def deduplicate_events(events: DataFrame, *partition_columns: str) -> DataFrame:
    """Deduplicate by ``event_id``, keeping all columns. Suitable for nested columns, which are never compared.

    Spark also applies the rank limit before the shuffle, so each task emits at most one row per event.
    No shuffle is needed if the events are already partitioned by ``partition_columns``.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_columns, "event_id").orderBy("event_id")
    )
    return (
        events.withColumn("_copy", row_number).filter(col("_copy") == 1).drop("_copy")
    )


def deduplicate_by_day(
    events: DataFrame, events_per_file: int = 1_000_000
) -> DataFrame:
    """Deduplicate events and repartition them for a date-partitioned write, shuffling full rows only once.

    A scan of two narrow columns counts the rows per day. Days are mapped to consecutive ranges, within which events
    are hashed by id. The ranges are split into equal partitions, sized to the smallest of ``events_per_file``, the
    events per core, and what a task can sort in memory. The same scan detects hot events, whose duplicates alone would
    fill a file. These cannot outnumber the files, and they are deduplicated first.
    """
    day_stats = _collect_day_stats(
        events, watched_share=min(_HOT_ID_SAMPLES_PER_FILE / events_per_file, 1.0)
    )
    is_hot = col("event_id").isin(
        [event_id for day in day_stats for event_id in day.hot_ids]
    )
    events = events.filter(~is_hot).union(deduplicate_events(events.filter(is_hot)))

    spark = events.sparkSession
    total_rows = max(sum(day.rows for day in day_stats), 1)
    partition_size = min(
        events_per_file,
        math.ceil(total_rows / spark.sparkContext.defaultParallelism),
        _target_events_per_partition(spark),
    )
    partitioned = events.withColumn(
        "_task", (_range_partition_position(day_stats) / partition_size).cast("int")
    )
    partitioned = partitioned.repartitionById(
        math.ceil(total_rows / partition_size), "_task"
    )
    return deduplicate_events(partitioned, "event_date", "_task").drop("_task")


def deduplicate_with_bitmap(
    events: DataFrame, bitmap_words: int = _BITMAP_WORDS
) -> DataFrame:
    """Like ``deduplicate_by_day``, but for events read from date-partitioned files. Most rows are not shuffled.

    Only the ids are counted, and each duplicate id sets a bit in a bitmap. An event whose bit is unset is unique and
    stays in its input partition. The rest are deduplicated by id, so hash collisions cannot cause data loss.
    """
    word_index = pmod(xxhash64("event_id"), lit(bitmap_words))
    bit_mask = expr("shiftleft(1L, pmod(hash(event_id), 64))")
    duplicate_ids = events.groupBy("event_id").count().filter(col("count") > 1)
    bitmap = broadcast(
        duplicate_ids.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    )

    is_candidate = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) != 0
    )
    unique_events, candidates = (
        events.join(bitmap, is_candidate, how) for how in ("left_anti", "left_semi")
    )
    return unique_events.union(
        deduplicate_events(candidates).hint("rebalance", "event_date")
    )


def _target_events_per_partition(spark: SparkSession) -> int:
    """Estimate how many events fit in a shuffle partition of the session's advisory size."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    number, unit = re.search(r"(\d+)([kmgtp]?)", advisory_size.lower()).groups()
    return max(
        int(number) * 1024 ** "bkmgtp".index(unit) // _SHUFFLED_EVENT_BYTES,
        _MIN_EVENTS_PER_PARTITION,
    )


def _range_partition_position(day_stats: list[Row]) -> Column:
    """Hash each event to a position in its day's range. The ranges are consecutive and sized by row count."""
    day_index = (
        array_position(
            lit([day.event_date for day in day_stats]).cast("array<date>"),
            col("event_date"),
        )
        - 1
    )
    row_counts = [day.rows for day in day_stats]

    def get_day_value(values: list[int]) -> Column:
        return get(lit(values).cast("array<bigint>"), day_index.cast("int"))

    day_offset = get_day_value(list(accumulate(row_counts, initial=0)))
    return coalesce(
        day_offset + pmod(xxhash64("event_id"), get_day_value(row_counts)), lit(0)
    )


def _collect_day_stats(events: DataFrame, watched_share: float) -> list[Row]:
    """Collect each day's row count (``rows``) and the ``hot_ids`` that occur frequently in a random sample.

    ``watched_share`` is the sampling fraction.
    """
    with_sampled_ids = events.withColumn(
        "watched_id", when(rand(seed=0) < watched_share, col("event_id"))
    )
    id_counts = with_sampled_ids.groupBy("event_date", "watched_id").agg(
        count("*").alias("rows")
    )
    hot_ids = collect_list(
        when(col("rows") > _HOT_ID_SAMPLES_PER_FILE, col("watched_id"))
    )
    return (
        id_counts.groupBy("event_date")
        .agg(F.sum("rows").alias("rows"), hot_ids.alias("hot_ids"))
        .collect()
    )
