"""Tests for license scanning: agreement with a naive phrase search and detection of modified notices."""

import re

import pytest

from clickweave.llm import jobs
from clickweave.llm.license_templates import NOTICES, Template
from clickweave.llm.licenses import scan_licenses
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    sample_rows,
    write_documents,
)

PHRASES = {
    (b"mit", b"license"): "mit",
    (b"apache", b"license"): "apache",
    (b"general", b"public", b"license"): "gpl",
}


def _reference_license_scan(text):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    matches = {
        position: label
        for position in range(len(words))
        for phrase, label in PHRASES.items()
        if tuple(words[position : position + len(phrase)]) == phrase
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_base_license_detection_matches_reference_scan(spark, tmp_path, medium_dir):
    texts = [
        "MIT-License",
        "mit license " * 3000,
        "general public\n\nLICENSE_apache...license, mit",
        "mit licenses, submit license, mit a license, public license, general public, mit\N{NO-BREAK SPACE}license",
        random_text(1, 30_000) + " Apache License",
    ]
    rows = [
        *sample_rows(medium_dir),
        *EDGE_CASE_ROWS,
        *enumerate(texts),
        (None, texts[0]),
        (0, texts[0]),
    ]
    actual = jobs.license_labels(spark, write_documents(tmp_path, rows))
    assert_rows_equal(
        actual.drop("labels", "score"),
        [(doc_id, *_reference_license_scan(text)) for doc_id, text in rows],
    )
    for row in actual.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0.7 <= row.score <= 1 if row.labels else row.score == 0


def test_nearby_alignment_diagonals_merge_into_one_verified_span(spark):
    words = random_text(2, 20).split()
    passages = [
        words,
        [*words[:10], "two", "more", *words[10:]],
        [*words[:10], *words[12:]],
        [*words[:10], "changed", *words[11:]],
        words[:12],
        [*words[10:], *words[:10]],
        [*words[:10], *random_text(3, 5).split(), *words[10:]],
        words * 2,
    ]
    texts = [
        " ".join(["three", "words", "before", *passage, "after"])
        for passage in passages
    ]
    scanned = scan_licenses(
        documents(spark, enumerate(texts)),
        [Template("own", " ".join(words), 0.7, slack=4)],
    )
    actual = [
        [(match.start, match.end, match.score) for match in row.matches]
        for row in sorted(scanned.collect())
    ]
    exact_match = (3, 23, 1.0)
    assert actual == [
        [exact_match],
        [(3, 25, 20 / 22)],
        [(3, 21, 0.9)],
        [(3, 23, 0.95)],
        [],
        [],
        [],
        [exact_match, (23, 43, 1.0)],
    ]


def test_labels_notice_that_omits_license_name(spark, tmp_path):
    modified_notice = (
        NOTICES[0]
        .text.replace("any person", "any natural or legal person")
        .replace(" and associated", "")
    )
    rows = [
        (1, f"# {modified_notice.upper()}"),
        (2, "Licensed under CC BY-NC 4.0. All rights reserved."),
        (3, random_text(4, 50)),
    ]
    actual = jobs.license_labels(spark, write_documents(tmp_path, rows)).select(
        "doc_id", "base_labels", "labels"
    )
    assert_rows_equal(
        actual, [(1, "", "mit"), (2, "", "cc-by-nc,rights-reserved"), (3, "", "")]
    )


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [Template("blank", "...")])
