"""The similarity rule for linking near-duplicate documents, and verification of candidate pairs."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    struct,
    when,
)

from clickweave.llm.batches import map_texts, slice_text_batches
from clickweave.llm.hashing import shingle_sets
from clickweave.llm.set_sketch import JointLikelihood, sketch
from clickweave.operators.lookups import null_safe_join
from clickweave.sources.scratch import materialize

_MAX_PAIRS_PER_BATCH = 64
_MAX_BYTES_PER_BATCH = 2 << 20


@dataclass(frozen=True)
class SimilarityRule:
    """Documents are linked if their shingle sets have a Jaccard similarity of at least ``percent`` percent."""

    shingle_words: int = 5
    percent: int = 80
    band_registers: int = 7
    """Registers per LSH band. Higher values produce fewer false positives but require more bands."""
    miss_rate: float = 1e-5
    """False negative rate for a pair at the threshold. Applies separately to LSH banding and the sketch estimate."""

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_registers) < 1 or not (
            0 < self.percent < 100 and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                f"sizes must be positive, and percent and miss_rate proper shares: {self}"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-((self.percent / 100) ** self.band_registers))
        )

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers


def sketch_texts(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, and the shingle set's ``digest`` and SetSketch ``registers`` for each row."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = list(shingle_sets(batch["text"], rule.shingle_words))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [
                        hashlib.blake2b(shingles, digest_size=16).digest()
                        for shingles in sets
                    ],
                    "registers": [
                        sketch(shingles, rule.registers).tobytes() for shingles in sets
                    ],
                }
            )

    return map_texts(
        texts,
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, registers binary",
    )


def confirmed_links(
    pairs: DataFrame, documents: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return the ``pairs`` (``a``, ``b``) that pass the sketch prefilter and then the exact Jaccard check.

    ``documents`` provides the texts, ``n_bytes`` and sketches. Pairs are verified in bounded batches, with each text
    shuffled and shingled once per batch. The ``family`` column co-locates pairs that share documents.
    """
    batched = batch_pairs(_filter_pairs_by_sketch(pairs, documents, rule))
    endpoints = batched.select(
        "lot", "a", "b", explode(array("a", "b")).alias("doc_id")
    )
    neighbors = collect_list(when(col("doc_id") == col("a"), col("b"))).alias(
        "partners"
    )
    batch_docs = null_safe_join(
        endpoints.groupBy("lot", "doc_id").agg(neighbors),
        documents.select("doc_id", "text"),
        ["doc_id"],
    )

    def verify_batch(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_pylist()
        chunks = slice_text_batches(table.to_batches())
        sets = dict(
            zip(
                ids,
                (
                    hashes
                    for chunk in chunks
                    for hashes in shingle_sets(chunk["text"], rule.shingle_words)
                ),
            )
        )
        links = [
            {"a": a, "b": b}
            for a, neighbor_ids in zip(ids, table["partners"].to_pylist())
            for b in neighbor_ids
            if _is_similar(sets[a], sets[b], rule.percent)
        ]
        return pa.Table.from_pylist(
            links, pa.schema({"a": pa.int64(), "b": pa.int64()})
        )

    return materialize(
        batch_docs.groupBy("lot").applyInArrow(verify_batch, "a long, b long"), "links"
    )


def batch_pairs(pairs: DataFrame) -> DataFrame:
    """Assign each pair (``a``, ``b``) to a batch (``lot``): up to 64 pairs and 2 MB of text, or one oversized pair."""
    capacity = lit(_MAX_BYTES_PER_BATCH) / (col("a_bytes") + col("b_bytes"))
    size = F.pow(
        2, floor(log2(least(greatest(capacity, lit(1)), lit(_MAX_PAIRS_PER_BATCH))))
    ).cast("int")
    ordered = (
        pairs.withColumn("width", size)
        .hint("rebalance", "family")
        .sortWithinPartitions("width", "family", "a")
    )
    batch_id = struct(
        "width", expr("monotonically_increasing_id() DIV width").alias("number")
    )
    return materialize(ordered.select("a", "b", batch_id.alias("lot")), "lots")


def _filter_pairs_by_sketch(
    pairs: DataFrame, documents: DataFrame, rule: SimilarityRule
) -> DataFrame:
    output_columns = ["a", "b", "family", "a_bytes", "b_bytes"]

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers = (
                b"".join(batch[f"{side}_registers"].to_pylist()) for side in "ab"
            )
            sketches = (
                np.frombuffer(buffer, np.uint8).reshape(-1, rule.registers)
                for buffer in registers
            )
            likelihood = JointLikelihood(
                *sketches, batch["a_size"].to_numpy(), batch["b_size"].to_numpy()
            )
            yield batch.select(output_columns).filter(
                likelihood.may_reach(rule.percent / 100, rule.miss_rate)
            )

    features = documents.select("doc_id", "n_bytes", "n_shingles", "registers")
    for side in "ab":
        pairs = null_safe_join(
            pairs,
            features.toDF(side, f"{side}_bytes", f"{side}_size", f"{side}_registers"),
            [side],
        )
    return pairs.mapInArrow(filter_batches, pairs.select(output_columns).schema)


def _is_similar(left: np.ndarray, right: np.ndarray, min_percent: int) -> bool:
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * intersection_size >= min_percent * (
        len(left) + len(right) - intersection_size
    )
