"""Market basket analysis: items that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from clickweave.commerce.transactions import TRANSACTION_KEY, filter_transaction_events
from clickweave.operators.lookups import null_safe_join, with_group_totals
from clickweave.sources.scratch import materialize


def compute_item_pair_lift(events: DataFrame, part_size: int = 128) -> DataFrame:
    """Compute the basket count and lift for each pair of items that occur in the same basket.

    Every generated pair contributes to the result, so none is discarded. Large baskets are hashed into chunks of about
    ``part_size`` items, and each pair of chunks gets its own join key, so all pairs are counted without a single task
    holding the whole basket.
    """
    line_items = filter_transaction_events(events, "purchase").select(
        *TRANSACTION_KEY, explode("items.item_id").alias("item")
    )
    line_items = with_group_totals(
        line_items.dropna().distinct(),
        TRANSACTION_KEY,
        ceil(count("*") / part_size).alias("parts"),
    )
    chunks = line_items.groupBy(
        *TRANSACTION_KEY, "parts", pmod(xxhash64("item"), col("parts")).alias("part")
    )
    chunks = materialize(chunks.agg(collect_list("item").alias("items")), "baskets")

    total_baskets = chunks.select(*TRANSACTION_KEY).distinct().count()
    item_counts = chunks.select(explode("items").alias("item")).groupBy("item").count()
    pairs = (
        _generate_item_pairs(chunks)
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("baskets"))
    )
    for side in "ab":
        pairs = null_safe_join(
            pairs, item_counts.toDF(f"item_{side}", f"baskets_{side}"), [f"item_{side}"]
        )
    return pairs.withColumn(
        "lift", col("baskets") / col("baskets_a") * total_baskets / col("baskets_b")
    )


def _generate_item_pairs(chunks: DataFrame) -> DataFrame:
    join_keys = [*TRANSACTION_KEY, "low", "high"]
    chunk_id = col("part")
    last_chunk_id = col("parts") - 1
    split_baskets = chunks.filter(col("parts") > 1)
    left = split_baskets.select(
        *TRANSACTION_KEY, chunk_id, explode(sequence(chunk_id, last_chunk_id)), "items"
    ).toDF(*join_keys, "items")
    right = split_baskets.select(
        *TRANSACTION_KEY, explode(sequence(lit(0), chunk_id)), chunk_id, "items"
    ).toDF(*join_keys, "others")
    chunk_pairs = (
        left.filter(col("low") < col("high"))
        .repartition(*join_keys)
        .join(right.repartition(*join_keys), join_keys)
    )
    across_chunks = chunk_pairs.select(explode("items").alias("item"), "others")

    later_items = F.slice("items", col("place") + 2, size("items"))
    within_chunks = chunks.select(
        "items", posexplode("items").alias("place", "item")
    ).select("item", later_items)
    pairs = across_chunks.union(within_chunks).select(
        "item", explode("others").alias("other")
    )
    return pairs.select(
        least("item", "other").alias("item_a"),
        greatest("item", "other").alias("item_b"),
    )
