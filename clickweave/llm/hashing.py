"""Vectorized 64-bit hashing of words and shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickweave.llm.batches import utf8_bytes

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets of each text in that array.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    in_word = np.pad((data != 0x20) & ((data < 0x09) | (data > 0x0D)), 1)
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    return _hash_ranges(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's shingles of ``shingle_size`` words.

    A shorter text produces a single shingle, and a text without words produces none.
    """
    hashes, offsets = hash_words(texts)
    for start, stop in pairwise(offsets.tolist()):
        word_hashes = hashes[start:stop]
        shingles = word_hashes
        for shift in range(1, min(shingle_size, len(word_hashes))):
            shingles = shingles[:-1] * GOLDEN_RATIO_64 + word_hashes[shift:]
        shingles = np.sort(shingles)
        yield np.concatenate(
            (shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range by mixing every 8-byte chunk with its distance from the end and summing the results."""
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    chunk_counts = (ends - starts + 7) >> 3
    first_chunks = np.cumsum(chunk_counts) - chunk_counts
    byte_offsets = np.repeat(starts - 8 * first_chunks, chunk_counts) + 8 * np.arange(
        chunk_counts.sum()
    )
    remaining_bytes = (np.repeat(ends, chunk_counts) - byte_offsets).astype(np.uint64)
    chunks = uint64_view[byte_offsets] << (64 - 8 * np.minimum(remaining_bytes, 8))
    return np.add.reduceat(
        mix64(chunks + remaining_bytes * GOLDEN_RATIO_64), first_chunks
    )
