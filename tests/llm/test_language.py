"""Tests for language identification: held-out accuracy and agreement with a reference distance calculation."""

import zlib
from collections import Counter

import pytest
import regex

from clickweave.llm import jobs, language
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    sample_rows,
    write_documents,
)


def _count_ngrams(text):
    normalized = " " + " ".join(regex.findall(r"\p{L}+", text.lower())) + " "
    ngrams = (
        normalized[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(normalized) - size + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def _rank_ngrams(text, top_k):
    counts = _count_ngrams(text)
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:top_k]


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labels = dict(sample_rows(medium_dir, "lang"))
    predictions = jobs.language_predictions(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_score_is_derived_from_out_of_place_distance(spark):
    train_texts = {
        "xx": "The other thing, then; THERE they go.",
        "yy": "Überall schöne Schiffe schwimmen schnell.",
    }
    profiles = language.learn_profiles(
        documents(spark, enumerate(train_texts.values()), list(train_texts)), length=40
    )
    for text in ("these others", "Schöner Schnee", "the Schiff 42"):
        ngrams, distances = _rank_ngrams(text, 15), {}
        for lang, train_text in train_texts.items():
            profile = _rank_ngrams(train_text, 40)
            distances[lang] = sum(
                abs(profile.index(ngram) - rank) if ngram in profile else 40
                for rank, ngram in enumerate(ngrams)
            )
        nearest = min(distances, key=distances.get)
        assert profiles.classify(text, 15) == (
            nearest,
            pytest.approx(1 - distances[nearest] / (40 * len(ngrams))),
        )


def test_ngrams_are_counted_across_block_boundaries(monkeypatch):
    monkeypatch.setattr(language, "_BLOCK", 97)
    text = random_text(1, 500)
    assert sorted(language.count_grams(text)[1]) == sorted(_count_ngrams(text).values())


def test_only_texts_with_letters_get_a_language_and_ties_break_alphabetically(
    spark, tmp_path
):
    rows = [
        *EDGE_CASE_ROWS,
        (10, "twin text"),
        (11, "twin text"),
        (12, "12 + 3²"),
        (13, "Ελληνικά"),
    ]
    langs = [None] * len(EDGE_CASE_ROWS) + ["bb", "aa", "cc", None]
    predictions = jobs.language_predictions(
        spark, write_documents(tmp_path, rows, langs)
    )
    expected = [
        (doc_id, "aa" if regex.search(r"\p{L}", text or "") else "und")
        for doc_id, text in rows
    ]
    assert_rows_equal(predictions.select("doc_id", "lang_pred"), expected)
    assert_rows_equal(
        predictions.filter("doc_id in (1, 12, 13)").select("score"), [(0.0,)] * 3
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_id = next(
        doc_id for doc_id in range(99) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    data_dir = write_documents(tmp_path, [(held_out_id, "some text")], ["en"])
    assert to_sorted_rows(jobs.language_predictions(spark, data_dir)) == [
        (held_out_id, True, "und", 0.0)
    ]


def test_rejects_too_many_distinct_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        language.learn_profiles(documents(spark, enumerate("abc"), ["xx", "yy", "zz"]))
