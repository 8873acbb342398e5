"""Tests for the corpus pipeline: an end-to-end run, each stage on edge cases, and every job on empty input."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from clickweave.cli import get_module_jobs
from clickweave.llm import jobs
from clickweave.llm.documents import read_documents
from clickweave.sources.tables import read_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, write_documents


def test_pipeline_applies_each_stage_and_packs_cleaned_text(spark, tmp_path):
    long_text = random_text(1, 3000)
    short_text = random_text(2, 100)
    # The email address is synthetic.
    texts = [
        long_text,
        "12 34",
        "Ελληνικά γράμματα",
        long_text.replace(" ", "\n"),
        f"{long_text} more",
        f"{short_text} a@example.com",
    ]
    data_dir = write_documents(
        tmp_path / "in", enumerate(texts), ["xx", None, None, "xx", None, None]
    )
    pieces = (
        corpus_pipeline.run(spark, data_dir, str(tmp_path)).orderBy("start").collect()
    )

    stage_dfs = [
        read_table(spark, f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == read_documents(spark, data_dir).dtypes for df in stage_dfs)
    doc_ids_by_stage = [sorted(row.doc_id for row in df.collect()) for df in stage_dfs]
    assert doc_ids_by_stage == [[0, 3, 4, 5], [0, 4, 5], [0, 5], [0, 5]]
    expected_texts = {0: long_text, 5: f"{short_text} <EMAIL>"}
    assert_rows_equal(
        stage_dfs[-1].select("text", "n_chars", "clean"),
        [(text, len(text), "other") for text in expected_texts.values()],
    )

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    for doc_id, text in expected_texts.items():
        *token_ids, last_id = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        )
        assert (tokenizer.decode(token_ids), last_id) == (text, jobs.SEPARATOR_ID)


def test_language_filter_keeps_all_sample_documents(spark, medium_dir):
    sample_df = read_documents(spark, medium_dir)
    assert (
        corpus_pipeline.keep_known_languages(spark, sample_df, medium_dir).count()
        == sample_df.count()
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", [1, 2, 3, None]),
        ("exact_dedup", [2, 5]),
        ("near_dedup", [5]),
        ("pii", []),
        ("packing", []),
    ],
)
def test_stage_handles_edge_case_rows(spark, tmp_path, name, dropped):
    expected_ids = [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    for doc_id in dropped:
        expected_ids.remove(doc_id)
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, EDGE_CASE_ROWS), str(tmp_path)
    )
    per_document_df = result_df.filter("start = 0") if name == "packing" else result_df
    assert_rows_equal(
        per_document_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )


@pytest.mark.parametrize("job", [*get_module_jobs(jobs).values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_documents(tmp_path, [])).collect() == []
