"""Batch tokenization with a ``tokenizers`` JSON file, encoding each distinct word only once per batch."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from clickweave.llm.batches import utf8_bytes

_WORDS_PER_CALL = 100

# Lookup table of bytes that never start a whitespace character in UTF-8.
_IS_NON_WHITESPACE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), (0xC2, 0xE1, 0xE2, 0xE3)
)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class BatchTokenizer:
    """Produces the same token IDs as encoding each text in full. Special token strings are treated as plain text."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, chunks: Sequence[pa.Array]) -> Iterator[np.ndarray]:
        """Yield each text's token IDs as a uint32 array. Words are dictionary-encoded across all chunks."""
        if not self._is_plain_byte_level():
            yield from chain.from_iterable(map(self._encode_whole, chunks))
            return
        words, counts = zip(*map(_split_words, chunks))
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        ids = self._encode_words(words.dictionary)
        for start, end in pairwise(
            accumulate(np.concatenate(counts).tolist(), initial=0)
        ):
            yield ids.take(words.indices[start:end]).values.to_numpy()

    def _is_plain_byte_level(self) -> bool:
        """Check that a word with its leading space encodes independently of context, preserving its exact bytes."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and isinstance(model, BPE)
            and pre_tokenizer.use_regex
            and not (
                pre_tokenizer.add_prefix_space
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and self._tokenizer.normalizer is None
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
            and all(
                model.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
            )
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return token IDs per word, encoding many words per call and recovering boundaries from token byte lengths."""
        data, offsets = utf8_bytes(words)
        starts_batch = ~_word_start_mask(data, offsets)[offsets]
        starts_batch[::_WORDS_PER_CALL] = True
        ids = np.concatenate(
            [
                np.empty(0, np.uint32),
                *self._encode_whole(_to_string_array(data, offsets[starts_batch])),
            ]
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(self._token_bytes[ids].cumsum(), offsets, "right"), ids
        )

    def _encode_whole(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for text in texts.to_pylist():
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            yield np.array(encoding.ids, np.uint32)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int32)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries that no token can span, and return the words and the word count per text."""
    data, offsets = utf8_bytes(texts)
    is_boundary = _word_start_mask(data, offsets)
    punctuation_offsets = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_boundary[punctuation_offsets] = _IS_ASCII_LETTER[data[punctuation_offsets - 1]]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _to_string_array(data, word_offsets), np.diff(
        np.searchsorted(word_offsets, offsets)
    )


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag spaces and newlines that directly precede a word in the same text. The mask includes the end offset."""
    separators = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
    mask = np.zeros(len(data) + 1, bool)
    mask[separators] = _IS_NON_WHITESPACE[data[separators + 1]]
    mask[offsets - 1] = False
    return mask


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )
