"""Tests for Order MinHash: agreement with a reference implementation and sensitivity to edits."""

import struct
from collections import Counter

import xxhash
from pyspark.sql.functions import col, lit

from clickweave.llm import jobs
from clickweave.llm.fingerprints import compute_fingerprint, fingerprint_similarity
from tests.comparing import assert_rows_equal, executed_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    uses_python_workers,
    write_documents,
)


def _hash(*values):
    """Reproduce Spark's ``xxhash64``, which seeds each value's hash with the hash of the preceding values."""
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(
            struct.pack("<q", value) if isinstance(value, int) else value, seed
        )
    return seed - 2**64 * (seed >= 2**63)


def _reference_fingerprint(text, num_slots=64):
    words = (text or "").replace("漢字", " 漢 字 ").encode().split()
    kmer_counts, elements = Counter(), []
    for position in range(max(len(words) - 1, 1)):
        kmer = _hash(*words[position : position + 2]) >> 31 << 31
        elements.append(
            (position, _hash(kmer, struct.pack("<i", kmer_counts[kmer])) >> 31 << 31)
        )
        kmer_counts[kmer] += 1

    def hash_slot(start):
        selected = (
            sorted(elements, key=lambda element: (element[1] - start) % 2**64) * 2
        )[:2]
        return (
            _hash(start, *(element_hash for _, element_hash in sorted(selected)))
            % 2**16
        )

    return "".join(
        f"{hash_slot(slot * 2**64 // num_slots - 2**63):04x}"
        for slot in range(num_slots)
    )


def _similarity_to_first(spark, texts):
    fingerprints = (
        compute_fingerprint(text, slots=512) for text in (lit(texts[0]), col("text"))
    )
    similarities = documents(spark, enumerate(texts)).select(
        "doc_id", fingerprint_similarity(*fingerprints)
    )
    return [value for _, value in sorted(similarities.collect())]


def test_fingerprints_match_reference_implementation(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            ["a b", "a b c", "to be or not " * 50, "x " * 300, random_text(1, 200)]
        ),
    ]
    actual = jobs.document_fingerprints(spark, write_documents(tmp_path, rows))
    assert_rows_equal(
        actual, [(doc_id, _reference_fingerprint(text)) for doc_id, text in rows]
    )
    plan = executed_plan(actual)
    assert "Exchange" not in plan and not uses_python_workers(plan)


def test_similarity_decreases_with_more_edits(spark):
    words = random_text(2, 2000).split()
    replacements = random_text(3, 2000).split()
    scores = _similarity_to_first(
        spark,
        [
            " ".join(words[:prefix_len] + replacements[prefix_len:])
            for prefix_len in (2000, 1900, 1500, 1000, 0)
        ],
    )
    assert (
        scores == sorted(set(scores), reverse=True)
        and scores[0] == 1
        and scores[-1] < 0.01
    )


def test_similarity_is_sensitive_to_kmer_order_and_frequency(spark):
    first = random_text(4, 1000)
    second = random_text(5, 1000)
    texts = [f"{first} {second}", f"{second} {first}", f"{first} {second} " * 3]
    _, swapped_score, repeated_score = _similarity_to_first(spark, texts)
    assert 0.4 < swapped_score < 0.6 and repeated_score < 0.2
