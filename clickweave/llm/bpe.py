"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from clickweave.llm.batches import map_texts, slice_text_batches
from clickweave.llm.documents import select_id_and_text

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The split pattern never matches or looks ahead across these boundaries: the start of a whitespace run, and
# punctuation that follows a letter or digit.
_SAFE_BOUNDARY = regex.compile(
    r"(?<=\P{White_Space})\p{White_Space}|(?<=[\p{L}\p{N}])\p{P}"
)
_MATCH = regex.compile(
    SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
)

Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Read a rank file with one base64 token and its rank per line. The file is only needed on the driver."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_documents(
    documents: DataFrame, ranks: Ranks, chunk_characters: int = 50_000
) -> DataFrame:
    """Encode each text with tiktoken, without special tokens, and return ``doc_id`` and token ``ids``.

    Long texts are encoded in chunks of about ``chunk_characters``, which does not affect the result. Null or empty
    text yields an empty array, and a null ``doc_id`` is passed through.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ChunkEncoder(ranks, chunk_characters)
        for batch in slice_text_batches(batches):
            ids = pa.array(
                [encoder.encode(text) for text in batch["text"].to_pylist()],
                pa.list_(pa.int32()),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return map_texts(
        select_id_and_text(documents), encode, "doc_id long, ids array<int>"
    )


def decode_documents(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode each row's tokens and return ``doc_id``, ``ids`` and the raw ``decoded`` bytes.

    The bytes may not be valid UTF-8, since a token sequence can end mid-character. Null ``ids`` decode to empty
    bytes. A token id missing from ``ranks`` raises an error.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _build_encoding(ranks, SPLIT_PATTERN)
        for batch in batches:
            decoded = [
                encoding.decode_bytes(ids.values.to_numpy().tolist())
                for ids in batch["ids"]
            ]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    ids = coalesce(col("ids"), array()).cast("array<int>").alias("ids")
    rows = encoded.select(col("doc_id").cast("long"), ids)
    return map_texts(rows, decode, "doc_id long, ids array<int>, decoded binary")


def split_at_safe_boundaries(text: str, chunk_characters: int) -> Iterator[str]:
    """Split text into chunks, ending each at the first safe boundary after ``chunk_characters`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_characters):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _ChunkEncoder:
    def __init__(self, ranks: Ranks, chunk_characters: int) -> None:
        self._splitting = _build_encoding(ranks, SPLIT_PATTERN)
        self._unsplit = _build_encoding(ranks, r"(?s).+")
        self._characters = chunk_characters

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate(
            [
                self._encode_chunk(chunk)
                for chunk in split_at_safe_boundaries(text, self._characters)
            ]
        )

    def _encode_chunk(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * self._characters:
            return self._splitting.encode_to_numpy(chunk, disallowed_special=()).astype(
                np.int32
            )
        # Pre-tokenize here, since a very long run with no boundary overflows the stack in tiktoken's regex engine.
        matches = (match[0] for match in _MATCH.finditer(chunk))
        return np.fromiter(
            (
                token
                for match in matches
                for token in self._unsplit.encode_ordinary(match)
            ),
            np.int32,
        )


def _build_encoding(ranks: Ranks, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
