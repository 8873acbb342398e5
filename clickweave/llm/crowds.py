"""Candidate pair generation, with no false negatives, for buckets too large for all-pairs comparison.

Uses positional prefix filtering (Xiao et al., 2008). With shingles ordered by ascending document frequency, the
overlap of two documents is bounded by the number of shingles each has from their first shared shingle onward. This
prunes documents with many unique edits, which have too few shingles remaining once the common ones are reached. A
bitmap filter (Sandes et al., 2020) prunes further pairs inside the join, before they are emitted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    desc,
    explode,
    least,
    row_number,
    shiftright,
)

from clickweave.llm.batches import map_texts, slice_text_batches
from clickweave.llm.groups import join_summaries, summarize_groups
from clickweave.llm.hashing import shingle_sets
from clickweave.llm.links import SimilarityRule
from clickweave.operators.lookups import null_safe_join
from clickweave.sources.scratch import materialize

_BITMAP_LONGS = 16


def find_large_bucket_pairs(documents: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return candidate pairs (``a``, ``b``) that cover every match between documents with different labels.

    ``documents`` must have the columns ``doc_id``, ``text`` and ``label``.
    """
    postings = materialize(
        _build_prefix_index(
            materialize(_build_shingle_sets(documents, rule), "sets"), rule
        ),
        "prefixes",
    )
    size = col("size")
    remaining = col("left")
    other_size = col("other_size")

    def meets_threshold(overlap: Column, second_size: Column) -> Column:
        return overlap * (100 + rule.percent) >= rule.percent * (size + second_size)

    # The smaller document in a pair needs more remaining shingles. Prune by (shingle, label, size) group first.
    smaller_postings = postings.filter(meets_threshold(remaining, size)).toDF(
        "shingle", *(f"other_{name}" for name in postings.columns[1:])
    )
    group_keys = ["shingle", "other_label", "other_size"]
    group_bounds = smaller_postings.groupBy(*group_keys).agg(
        F.max("other_left").alias("most_left")
    )
    is_eligible = (col("label") != col("other_label")) & (other_size <= size)
    is_candidate = is_eligible & meets_threshold(
        least(remaining, "most_left"), other_size
    )
    candidates = materialize(
        null_safe_join(postings, group_bounds, ["shingle"], "inner").filter(
            is_candidate
        ),
        "promising",
    )

    xor_words = (
        col("bitmap")[i].bitwiseXOR(col("other_bitmap")[i])
        for i in range(_BITMAP_LONGS)
    )
    max_overlap = least(
        remaining,
        "other_left",
        shiftright(size + other_size - sum(map(bit_count, xor_words)), 1),
    )
    pairs = null_safe_join(candidates, smaller_postings, group_keys, "inner").filter(
        meets_threshold(max_overlap, other_size)
    )
    return pairs.select("doc_id", "other_doc_id").toDF("a", "b")


def _build_shingle_sets(documents: DataFrame, rule: SimilarityRule) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = [
                hashes.view(np.int64)
                for hashes in shingle_sets(batch["text"], rule.shingle_words)
            ]
            columns = {
                "size": list(map(len, sets)),
                "bitmap": list(map(_build_bitmap, sets)),
                "set": sets,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "label": batch["label"], **columns}
            )

    return map_texts(
        documents,
        shingle_batches,
        "doc_id long, label long, size long, bitmap array<long>, set array<long>",
    )


def _build_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Flip one bit per shingle, so the Hamming distance of two bitmaps is at most the sets' symmetric difference."""
    num_bits = 64 * _BITMAP_LONGS
    return np.packbits(np.bincount(shingles % num_bits, minlength=num_bits) & 1).view(
        np.int64
    )


def _build_prefix_index(sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Build an inverted index of shared prefix shingles. ``left`` counts a document's shingles from that one onward."""
    shingles = sets.select("doc_id", explode("set").alias("shingle"))
    doc_frequencies = summarize_groups(
        shingles, "shingle", count("*").alias("holders"), having="holders > 1"
    )
    reverse_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("holders"), desc("shingle"))
    )
    ranked = join_summaries(shingles, doc_frequencies, "shingle").withColumn(
        "left", reverse_rank.cast("long")
    )
    prefixes = ranked.join(sets, "doc_id").filter(
        100 * col("left") >= rule.percent * col("size")
    )
    return prefixes.select("shingle", "doc_id", "label", "size", "left", "bitmap")
