"""Tests that chunked BPE encoding matches unchunked encoding and that decoding restores the original bytes."""

import hashlib
import os

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from clickweave.llm import bpe, jobs
from clickweave.sources.tables import small_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sample_rows, write_documents


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE))


@pytest.fixture(scope="module")
def encode_whole(ranks):
    encoding = tiktoken.Encoding(
        "whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_token_ids_match_unchunked_encoding_and_round_trip(
    spark, tmp_path, small_dir, encode_whole
):
    def compute_expected(text):
        ids = encode_whole(text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )

    rows = [*sample_rows(small_dir), *EDGE_CASE_ROWS]
    actual = jobs.bpe_round_trip(spark, write_documents(tmp_path, rows))
    assert_rows_equal(
        actual, [(doc_id, *compute_expected(text or "")) for doc_id, text in rows]
    )


@settings(database=None, deadline=None, max_examples=500)
@given(st.text("as'l1.é漢。 \n\t\N{NO-BREAK SPACE}", max_size=40), st.integers(1, 6))
def test_splitting_at_safe_boundaries_preserves_pretokenization(text, chunk_size):
    chunks = bpe.split_at_safe_boundaries(text, chunk_size)
    matches = [
        match for chunk in chunks for match in regex.findall(bpe.SPLIT_PATTERN, chunk)
    ]
    assert matches == regex.findall(bpe.SPLIT_PATTERN, text)


def test_tiny_chunks_and_unsplittable_runs_preserve_token_ids(
    spark, ranks, encode_whole
):
    texts = [
        "it's   they'll\n\n go",
        "a" * 300,
        " " * 300 + "x",
        "漢字" * 50 + "。\x1c\x1c \x85 1+2",
        "-=" * 99,
    ]
    actual = bpe.encode_documents(
        documents(spark, enumerate(texts)), ranks, chunk_characters=3
    )
    assert_rows_equal(actual, enumerate(map(encode_whole, texts)))


def test_very_long_whitespace_run_round_trips(spark, ranks):
    text = " " * 1_200_000 + "end"
    decoded = bpe.decode_documents(
        bpe.encode_documents(documents(spark, [(1, text)]), ranks), ranks
    )
    assert decoded.select("decoded").first()[0] == text.encode()


def test_incomplete_utf8_sequence_decodes_to_raw_bytes(spark, ranks):
    encoded = small_table(
        spark, [(1, [ranks[b"\xf0"]]), (2, None)], "doc_id long, ids array<int>"
    )
    assert_rows_equal(
        bpe.decode_documents(encoded, ranks).drop("ids"), [(1, b"\xf0"), (2, b"")]
    )
