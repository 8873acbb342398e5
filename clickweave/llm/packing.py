"""Sequence packing with the Sum-of-Squares online bin packing algorithm (Csirik et al., 2006).

Each task tokenizes and packs its documents in one streaming pass, with no shuffle. Sequences never span partitions,
so a failed task can be retried independently.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clickweave.llm.batches import map_texts, group_text_batches
from clickweave.llm.documents import select_id_and_text
from clickweave.llm.tokenizing import BatchTokenizer

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
)
_PIECES_PER_BATCH = 1000


class Piece(NamedTuple):
    """A contiguous slice of a document's token IDs, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class SumOfSquaresPacker:
    """Bin packer that balances open windows across fill levels so that most pieces find an exact fit."""

    def __init__(self, capacity: int, max_padding: int, max_open: int) -> None:
        self._capacity = capacity
        self._max_padding = max_padding
        self._max_open = max_open
        self._windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]
        self.level_counts = np.zeros(capacity + 1, np.int64)

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield packed windows. Long documents are split into full windows, and only the remainder is bin-packed."""
        for remainder in documents:
            while len(remainder.ids) > self._capacity:
                full_piece, remainder = remainder.cut(self._capacity)
                yield [full_piece]
            if window := self.place(remainder._replace(ids=remainder.ids.copy())):
                yield window
            elif self.level_counts.sum() > self._max_open:
                yield from self._close_all()
        yield from self._close_all()

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to a window at the best fill level, and return the window if it is now full."""
        level = self._best_level(len(piece.ids))
        window = [*self._take(level), piece] if level else [piece]
        level += len(piece.ids)
        if level == self._capacity:
            return window
        self._windows[level].append(window)
        self.level_counts[level] += 1
        return None

    def _best_level(self, length: int) -> int:
        """Return the highest fill level that minimizes the sum of squared counts. Level 0 opens a new window."""
        source_counts = self.level_counts[: self._capacity + 1 - length]
        target_counts = self.level_counts[length:]
        source_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        target_delta = 2 * target_counts + 1
        source_delta[0] = target_delta[-1] = 0
        return (
            len(source_counts) - 1 - int((source_delta + target_delta)[::-1].argmin())
        )

    def _take(self, level: int) -> list[Piece]:
        self.level_counts[level] -= 1
        return self._windows[level].pop()

    def _close_all(self) -> Iterator[list[Piece]]:
        """Flush open windows, fullest first, filling gaps over ``max_padding`` with tokens from the emptiest."""
        levels = np.repeat(np.arange(self._capacity + 1), self.level_counts)
        windows = deque(self._take(level) for level in levels)
        while windows:
            window = windows.pop()
            gap = self._capacity - sum(len(piece.ids) for piece in window)
            while windows and gap > self._max_padding:
                moved, remainder = windows[0].pop().cut(gap)
                window.append(moved)
                gap -= len(moved.ids)
                if len(remainder.ids):
                    windows[0].append(remainder)
                elif not windows[0]:
                    windows.popleft()
            yield window


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    separator_id: int,
    capacity: int = 2048,
    max_padding: int = 16,
    max_open: int = 8192,
) -> DataFrame:
    """Tokenize each document, append ``separator_id``, and pack into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    ``sequence_id``, the contiguous ``offset`` in that sequence, and ``ids`` as little-endian uint32 values.

    Open windows are flushed when a task ends or holds more than ``max_open`` of them. Flushing splits a few documents
    so that every window but the last needs at most ``max_padding`` padding tokens. Null or empty text yields only the
    separator. Duplicate rows are each packed, and a null ``doc_id`` is preserved.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "capacity must be positive, and max_padding must not be negative"
        )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _tokenize_batches(
            batches, BatchTokenizer(tokenizer_json), separator_id
        )
        windows = SumOfSquaresPacker(capacity, max_padding, max_open).pack(pieces)
        rows = _rows(windows, first_sequence_id=TaskContext.get().partitionId() << 32)
        while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), _SCHEMA)

    return map_texts(
        select_id_and_text(documents), pack_partition, from_arrow_schema(_SCHEMA)
    )


def build_padded_sequences(
    pieces: DataFrame, padding_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and the piece ``lengths`` for masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(concatenated, 4 * capacity, lit(padding_id.to_bytes(4, "little")))
    return pieces.groupBy("sequence_id").agg(
        padded.alias("ids"), sorted_pieces["length"].alias("lengths")
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: BatchTokenizer, separator_id: int
) -> Iterator[Piece]:
    for group in group_text_batches(batches, megabytes=16):
        doc_ids = (doc_id for batch in group for doc_id in batch["doc_id"].to_pylist())
        for doc_id, ids in zip(
            doc_ids, tokenizer.encode([batch["text"] for batch in group])
        ):
            yield Piece(
                doc_id, len(ids) + 1, 0, np.append(ids, separator_id).astype("<u4")
            )


def _rows(windows: Iterable[list[Piece]], first_sequence_id: int) -> Iterator[tuple]:
    for sequence_id, window in enumerate(windows, first_sequence_id):
        offset = 0
        for piece in window:
            yield piece.doc_id, piece.start, len(
                piece.ids
            ), piece.doc_tokens, sequence_id, offset, piece.ids.tobytes()
            offset += len(piece.ids)
