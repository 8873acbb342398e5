"""Tests for the masked language model: numerical correctness and pseudo-perplexity on held-out text."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from clickweave.llm import jobs
from clickweave.llm.documents import read_documents
from clickweave.llm.hashing import hash_words
from clickweave.llm.pseudo_likelihood import score_documents, train_masked_model
from clickweave.llm.window_network import ForwardPass, NetworkShape, initial_weights
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    sample_rows,
    write_documents,
)

TINY_SHAPE = NetworkShape(reach=2, embedding=3, hidden=4, classes=3, members=4)


def _random_weights():
    return np.random.default_rng(0).normal(
        size=len(initial_weights(TINY_SHAPE, np.ones(TINY_SHAPE.vocabulary), seed=0))
    )


def _perplexities(spark, model, texts):
    scored_df = score_documents(documents(spark, enumerate(texts)), model)
    return np.array([row.pseudo_perplexity for row in sorted(scored_df.collect())])


def test_token_probabilities_sum_to_one():
    contexts = np.tile([1, TINY_SHAPE.vocabulary, 5, 0], (TINY_SHAPE.vocabulary, 1))
    log_probs = ForwardPass(
        TINY_SHAPE, _random_weights(), contexts, np.arange(TINY_SHAPE.vocabulary)
    ).log_probabilities()
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = _random_weights()
    batch = rng.integers(0, TINY_SHAPE.vocabulary + 1, (30, 4)), rng.integers(
        0, TINY_SHAPE.vocabulary, 30
    )

    def loss(params):
        return -ForwardPass(TINY_SHAPE, params, *batch).log_probabilities().sum()

    expected = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert ForwardPass(TINY_SHAPE, weights, *batch).gradient() == pytest.approx(
        expected, abs=1e-5
    )


def test_model_averaging_learns_bidirectional_context(spark):
    # In this synthetic corpus each word determines its pair, so bidirectional context fully predicts a masked word.
    pairs = [f"left{i % 8} right{i % 8}" for i in range(150_000)]
    model = train_masked_model(
        documents(spark, enumerate(pairs)),
        NetworkShape(classes=8, members=4),
        learning_rate=0.2,
    )
    matching_ppl, mismatched_ppl = _perplexities(
        spark, model, ["left3 right3", "left3 right4"]
    )
    assert matching_ppl < 1.5 and mismatched_ppl > 20


def test_held_out_perplexity_is_below_unigram_baseline_and_shuffled_text(
    spark, medium_dir
):
    train_df = read_documents(spark, medium_dir).filter(col("doc_id") % 10 > 0)
    held_out = [
        text
        for doc_id, text in sample_rows(medium_dir)
        if doc_id % 10 == 0 and len(text) > 500
    ]
    # Simulate corrupted documents by shuffling the characters of each held-out text.
    shuffled = ["".join(random.Random(3).sample(text, len(text))) for text in held_out]
    clean_ppl, shuffled_ppl = _perplexities(
        spark, train_masked_model(train_df), held_out + shuffled
    ).reshape(2, -1)
    unigram_ppl = _perplexities(spark, train_masked_model(train_df, epochs=0), held_out)
    assert np.median(clean_ppl / unigram_ppl) < 0.9
    assert (clean_ppl < shuffled_ppl).mean() > 0.95


def test_words_sharing_a_token_split_its_probability_by_frequency(spark):
    word_counts = {f"word{count}": count for count in range(1, 41)}
    corpus = [" ".join([word] * count) for word, count in word_counts.items()]
    model = train_masked_model(
        documents(spark, enumerate(corpus)), TINY_SHAPE, epochs=0
    )

    def get_token(word):
        # The nine most frequent words get dedicated tokens; the rest are hashed into three shared buckets.
        return (
            word
            if word_counts.get(word, 0) > 31
            else int(hash_words(pa.array([word]))[0].view(np.int64)[0] % 3)
        )

    def compute_log_prob(word):
        bucket_counts = [
            count
            for other, count in word_counts.items()
            if get_token(other) == get_token(word)
        ]
        token_prob = (sum(bucket_counts) + 0.5) / (
            sum(word_counts.values()) + 0.5 * TINY_SHAPE.vocabulary
        )
        conditional_prob = (word_counts.get(word, 0) + 0.5) / (
            sum(bucket_counts) + 0.5 * (len(bucket_counts) + 1)
        )
        return math.log(
            token_prob if get_token(word) == word else token_prob * conditional_prob
        )

    multiword_texts = [
        "word1 word40",
        "word2 word30 word2",
        "word7 unseen word7 word31",
        "word3 " * 5,
    ]
    rows = [
        *enumerate([*word_counts, "unseen"]),
        *zip([0, 0, None, None], multiword_texts),
    ]
    scored_rows = score_documents(documents(spark, rows), model).collect()
    expected = {
        (doc_id, len(text.split())): sum(map(compute_log_prob, text.split()))
        for doc_id, text in rows
    }
    assert len(scored_rows) == len(rows)
    assert {row[:2]: row.log_likelihood for row in scored_rows} == pytest.approx(
        expected, rel=1e-5
    )


def test_edge_case_rows_are_scored_in_full_and_duplicates_score_equally(
    spark, tmp_path
):
    rows = jobs.pseudo_likelihood_scores(
        spark, write_documents(tmp_path, [*EDGE_CASE_ROWS, (9, "Yes, no\tor\nmaybe.")])
    ).collect()
    scores = {row.doc_id: row[1:] for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert scores[1] == scores[2] == scores[3] == (0, 0.0, None)
    assert (scores[9][0], scores[2**63 - 1][0]) == (4, 40_000)
    assert scores[9][2] == pytest.approx(math.exp(-scores[9][1] / 4))
    assert all(
        row[1:] == pytest.approx(scores[5], rel=1e-5) for row in rows if row.doc_id == 5
    )


def test_model_trained_on_empty_corpus_predicts_uniform_distribution(spark):
    model = train_masked_model(documents(spark, [(1, None)]), TINY_SHAPE)
    assert _perplexities(spark, model, [random_text(1, 20)]) == pytest.approx(
        [TINY_SHAPE.vocabulary], rel=1e-5
    )
