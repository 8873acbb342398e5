"""Tests for sequence packing: token coverage, padding overhead and the sum-of-squares heuristic."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clickweave.llm import jobs
from clickweave.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    pack_documents,
    build_padded_sequences,
)
from clickweave.llm.tokenizing import BatchTokenizer
from tests.comparing import executed_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sample_rows, write_documents


def _tokenizer(file_name=jobs.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


def _make_piece(length):
    return Piece(0, length, 0, np.zeros(length, np.uint32))


def test_packs_each_token_once_into_contiguous_nearly_full_sequences(
    spark, tmp_path, small_dir
):
    rows = [(100 + doc_id, text) for doc_id, text in sample_rows(small_dir)]
    rows += [row for row in EDGE_CASE_ROWS if row != (None, None)]
    tokenizer = _tokenizer()
    token_ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }
    packed_df = jobs.packed_pieces(spark, write_documents(tmp_path, rows))

    coverage = Counter()
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.offset):
        doc_token_ids = token_ids[piece.doc_id]
        assert (piece.doc_tokens, piece.offset) == (
            len(doc_token_ids),
            sequence_lengths[piece.sequence_id],
        ) and piece.length > 0
        assert piece.ids_crc32 == zlib.crc32(
            np.array(doc_token_ids[piece.start : piece.start + piece.length], "<u4")
        )
        coverage.update(
            (piece.doc_id, pos)
            for pos in range(piece.start, piece.start + piece.length)
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert coverage == Counter(
        (doc_id, pos) for doc_id, _ in rows for pos in range(len(token_ids[doc_id]))
    )
    assert all(
        2048 - 16 <= length <= 2048 for length in sorted(sequence_lengths.values())[1:]
    )
    assert "Exchange" not in executed_plan(packed_df)


def test_sequences_are_concatenated_in_order_and_padded(spark):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    pieces_df = pack_documents(
        documents(spark, [(1, "a b"), (2, None)]).coalesce(1),
        tokenizer_path,
        1,
        capacity=6,
    )
    (sequence,) = build_padded_sequences(
        pieces_df, padding_id=50256, capacity=6
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *_tokenizer().encode("a b").ids,
        1,
        1,
        50256,
        50256,
    ]
    assert sequence.lengths == [3, 1]


def test_packer_picks_fill_level_that_minimizes_sum_of_squares():
    capacity, rng, level_counts = 20, random.Random(1), Counter()
    packer = SumOfSquaresPacker(capacity, max_padding=0, max_open=1000)

    def simulate_placement(level, length):
        counts = level_counts - Counter([level]) + Counter([level + length])
        return Counter(
            {level: count for level, count in counts.items() if level < capacity}
        )

    for length in rng.choices(range(1, capacity + 1), k=600):
        candidates = [
            level for level in (0, *level_counts) if level + length <= capacity
        ]
        best_level = min(
            candidates,
            key=lambda level: (
                sum(count**2 for count in simulate_placement(level, length).values()),
                -level,
            ),
        )
        level_counts = simulate_placement(best_level, length)
        assert (packer.place(_make_piece(length)) is not None) == (
            best_level + length == capacity
        )
        assert packer.level_counts.tolist() == [
            level_counts[level] for level in range(capacity + 1)
        ]


def test_pieces_over_half_capacity_fill_sequences_without_exceeding_max_open():
    packer = SumOfSquaresPacker(100, max_padding=0, max_open=49)
    num_sequences = 0
    for sequence in packer.pack(_make_piece(60) for _ in range(1000)):
        assert (
            packer.level_counts.sum() <= 49
            and sum(len(piece.ids) for piece in sequence) == 100
        )
        num_sequences += 1
    assert num_sequences == 600


@pytest.mark.parametrize("file_name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_batch_tokenizer_matches_full_text_encoding(file_name):
    rng = random.Random(2)
    tokenizer = _tokenizer(file_name)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "a",
        "The",
        "'s",
        "1",
        ".",
        "é",
        "漢",
        "\N{NO-BREAK SPACE}",
        "\N{EM SPACE}",
        "\x1c",
    ]
    texts = [
        "".join(rng.choices([*fragments, "<|endoftext|>"], k=rng.randrange(25)))
        for _ in range(2000)
    ]
    batch_tokenizer = BatchTokenizer(tokenizer.to_str())
    for batch in (texts, [""]):
        actual = [
            ids.tolist()
            for ids in batch_tokenizer.encode(
                [pa.array(batch)[:900], pa.array(batch)[900:]]
            )
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
