"""Helpers for Python tasks that process Arrow batches of text with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(df: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow`` to text rows, setting the session's Arrow batch limit to 4 MB if it is unset.

    Default batches can reach tens of megabytes, and the executor and its Python worker each hold several copies.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_OPTION, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_OPTION, "4m")
    return df.mapInArrow(function, schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], megabytes: int = 1
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``megabytes`` of ``text`` each to bound task memory. Rows are never split."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        slice_starts = np.flatnonzero(
            np.diff(end_offsets // (megabytes << 20), prepend=-1)
        )
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def group_text_batches(
    batches: Iterable[pa.RecordBatch], megabytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group the output of ``slice_text_batches`` into lists of about ``megabytes`` each for bulk processing."""
    group, group_bytes = [], 0
    for batch in slice_text_batches(batches):
        group.append(batch)
        group_bytes += batch.nbytes
        if group_bytes >= megabytes << 20:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes, and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
