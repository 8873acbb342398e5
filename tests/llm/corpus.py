"""Builders for small document tables. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "row",
    "rows",
    "clean",
    "size",
    "shard",
    "ids",
    "digest",
    "label",
    "count",
    "a",
    "x.y",
)

Rows = Iterable[tuple[int | None, str | None]]


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of random words. Texts with different seeds rarely share a word bigram."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "word"),
    (5, "A repeated row"),
    (5, "A repeated row"),
    (None, "A row without an id"),
    (None, None),
    (
        -(2**63),
        "Ünï\N{NO-BREAK SPACE}cödé \N{GRINNING FACE} 漢字\x00 <|endoftext|> it's  12\r\n",
    ),
    (2**63 - 1, random_text(0, 40_000)),
]


def arrow_documents(rows: Rows, langs: Iterable[str | None] | None = None) -> pa.Table:
    """Build an Arrow table from (id, text) rows, adding the other document columns and ``CONFLICTING_COLUMNS``."""
    ids, texts = list(zip(*rows)) or ([], [])
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs or [None] * len(ids), pa.string()),
        "source": pa.nulls(len(ids), pa.string()),
        "n_chars": pa.array([text and len(text) or None for text in texts], pa.int64()),
    }
    return pa.table(
        columns
        | dict.fromkeys(
            CONFLICTING_COLUMNS, pa.array(["other"] * len(ids), pa.string())
        )
    )


def documents(
    spark: SparkSession, rows: Rows, langs: Iterable[str | None] | None = None
) -> DataFrame:
    """Build a documents DataFrame with at most three partitions."""
    return spark.createDataFrame(arrow_documents(rows, langs)).coalesce(3)


def write_documents(
    data_dir: Path, rows: Rows, langs: Iterable[str | None] | None = None
) -> str:
    """Write the documents table to ``data_dir`` and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    pq.write_table(arrow_documents(rows, langs), data_dir / "documents.parquet")
    return str(data_dir)


def sample_rows(data_dir: str, column: str = "text") -> list[tuple[int, str]]:
    """Read ``doc_id`` and one other column for every document in ``data_dir``."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def uses_python_workers(plan: str) -> bool:
    """Return whether a physical plan requires Python workers."""
    return any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
