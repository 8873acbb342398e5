"""Tests for SetSketch, and for near-duplicate groups against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweave.definitions import get_sql_definition
from clickweave.llm import jobs, near_duplicates, set_sketch
from clickweave.llm.links import SimilarityRule, batch_pairs
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    sample_rows,
    write_documents,
)


def _random_hashes(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def _edited_copies(seed, copies, words, most_edits):
    rng = random.Random(seed)
    for _ in range(copies):
        tokens = random_text(seed, words).split()
        for position in rng.sample(range(words), rng.randint(0, most_edits)):
            tokens[position] = rng.choice(
                ["the", "", "of a", random_text(rng.getrandbits(32), 1)]
            )
        yield " ".join(tokens)


@pytest.mark.parametrize("count, cut", [(2, 1), (40, 0), (300, 7), (20_000, 9_000)])
def test_merged_sketches_equal_sketch_of_union(count, cut):
    elements = _random_hashes(count, count)
    first, second, union = (
        set_sketch.sketch(subset, 343)
        for subset in (elements[:cut], elements[cut // 2 :], elements)
    )
    assert set_sketch.merge(first, second).tolist() == union.tolist()


@pytest.mark.parametrize(
    "common, only_first, only_second",
    [(80, 10, 10), (4, 1, 0), (500, 300, 200), (0, 50, 50)],
)
def test_joint_estimate_approximates_jaccard_and_rejects_only_dissimilar_sets(
    common, only_first, only_second
):
    union_size = common + only_first + only_second
    num_trials = 100
    sizes = np.full(num_trials, common + only_first), np.full(
        num_trials, common + only_second
    )
    sets = [_random_hashes(seed, union_size) for seed in range(num_trials)]
    first = np.array(
        [
            set_sketch.sketch(elements[: union_size - only_second], 343)
            for elements in sets
        ]
    )
    second = np.array(
        [set_sketch.sketch(elements[only_first:], 343) for elements in sets]
    )
    likelihood = set_sketch.JointLikelihood(first, second, *sizes)
    assert (first == second).mean() >= common / union_size - 0.005
    assert likelihood.estimate().mean() == pytest.approx(common / union_size, abs=0.01)
    assert likelihood.estimate().std() < 0.03
    assert set(likelihood.may_reach(0.8, 1e-5)) == {common / union_size >= 0.8}


def test_groups_match_brute_force_with_far_fewer_comparisons(
    spark, tmp_path, small_dir, monkeypatch
):
    original_confirmed_links = near_duplicates.confirmed_links
    pair_counts = []

    def confirmed_links_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed_links(pairs, *args)

    monkeypatch.setattr(near_duplicates, "confirmed_links", confirmed_links_spy)
    chain_words = random_text(1, 300).split()
    shared_prefix = random_text(2, 60)
    texts = [
        *(text for _, text in sample_rows(small_dir)),
        *_edited_copies(seed=3, copies=600, words=100, most_edits=10),
        *_edited_copies(seed=4, copies=25, words=40, most_edits=5),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 10)),
        *(f"{shared_prefix} {random_text(100 + i, 3 + i % 30)}" for i in range(200)),
        "Exactly four OF five pairs agree",
        "exactly four of five pairs",
        "Éa",
        "éa",
    ]
    data_dir = write_documents(
        tmp_path, enumerate(random.Random(5).sample(texts, len(texts)))
    )
    assert_matches_sql(
        jobs.near_duplicate_groups(spark, data_dir),
        get_sql_definition("near_duplicate_groups"),
        data_dir,
    )
    assert sum(pair_counts) < 600 * 599 / 2 / 10


def test_handles_edge_cases_with_five_word_shingles(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    rows = [
        *EDGE_CASE_ROWS,
        (6, "a REPEATED\nrow"),
        (7, "A row without an id"),
        (8, random_text(0, 39_000)),
    ]
    expected = [
        *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3, None)),
        *((doc_id, 1, doc_id, True) for doc_id in (4, 5, 5, 7, None)),
        (6, 1, 5, False),
        (min_id, 2, min_id, True),
        (8, 38_996, 8, True),
        (max_id, 39_996, 8, False),
    ]
    assert_rows_equal(
        near_duplicates.find_near_duplicates(documents(spark, rows)), expected
    )


def test_batches_respect_pair_and_byte_limits_except_for_oversized_pairs(spark):
    size_expr = "element_at(array(10L, 100000L, 5000000L), int(id % 3) + 1)"
    pairs = spark.range(600).selectExpr(
        "id a", "-1L b", "-1L family", f"{size_expr} a_bytes", f"{size_expr} b_bytes"
    )
    batch_sizes = (
        batch_pairs(pairs).join(pairs, ["a", "b"]).groupBy("lot", "a_bytes").count()
    )
    stats_by_doc_size = batch_sizes.groupBy("a_bytes").agg(
        F.max("count"), F.sum("count")
    )
    assert_rows_equal(
        stats_by_doc_size, [(10, 64, 200), (100_000, 8, 200), (5_000_000, 1, 200)]
    )


def test_lsh_false_negative_rate_at_threshold_is_within_limit():
    rule = SimilarityRule()
    assert (1 - 0.8**rule.band_registers) ** rule.bands <= rule.miss_rate
    with pytest.raises(ValueError):
        SimilarityRule(percent=0)
