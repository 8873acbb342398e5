"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. New documents are hashed and their digests repartitioned
to match the buckets, so the sort-merge join never shuffles the index. Document text is never shuffled either.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    regexp_replace,
    sha2,
    unhex,
)

from clickweave.llm.documents import select_id_and_text, empty_if_null
from clickweave.llm.groups import join_summaries, summarize_groups
from clickweave.sources import files
from clickweave.sources.scratch import materialize

# Matches runs of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_BUCKETS_FILE = "_BUCKETS"


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the text after collapsing each run of ASCII whitespace to one space."""
    return unhex(
        sha2(
            regexp_replace(empty_if_null(text), _IRREGULAR_WHITESPACE_PATTERN, " "), 256
        )
    )


@dataclass(frozen=True)
class DigestIndex:
    """Persistent index with one (``digest``, ``keep_id``) entry per distinct text. Supports one writer at a time."""

    spark: SparkSession
    path: str
    buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, buckets: int | None = None
    ) -> DigestIndex:
        """Open or create the index. ``buckets`` is fixed at creation and defaults to the shuffle partition count."""
        stored_buckets = files.read_text(spark, f"{path}/{_BUCKETS_FILE}")
        if not stored_buckets:
            stored_buckets = str(
                buckets or spark.conf.get("spark.sql.shuffle.partitions")
            )
            files.write_text(spark, f"{path}/{_BUCKETS_FILE}", stored_buckets)
        return cls(spark, files.qualify_path(spark, path), int(stored_buckets))

    def entries(self) -> DataFrame:
        """Return the current index entries."""
        with self._table() as table:
            return self.spark.table(table)

    def new_entries(self, digests: DataFrame) -> DataFrame:
        """Return the digests not yet indexed, each with its smallest ``doc_id``, using a sort-merge anti-join."""
        unique_digests = (
            digests.filter(isnotnull("doc_id"))
            .groupBy("digest")
            .agg(F.min("doc_id").alias("keep_id"))
        )
        # Materialize first, or Spark pushes the anti-join below the aggregate and sends all duplicates to one task.
        return self._merged(materialize(unique_digests, "first-copies"), "left_anti")

    def add(self, digests: DataFrame) -> None:
        """Append ``new_entries`` to the index. This operation is idempotent."""
        with self._table() as table:
            self.new_entries(digests).write.insertInto(table)

    def resolve(self, digests: DataFrame) -> DataFrame:
        """Add the indexed ``keep_id`` and ``group_size``, the number of input rows with the same digest."""
        groups = summarize_groups(digests, "digest", count("*").alias("group_size"))
        return join_summaries(
            digests, groups, "digest", extended=self._merged(groups, "left")
        )

    def _merged(self, digests: DataFrame, how: str) -> DataFrame:
        return digests.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )

    @contextmanager
    def _table(self) -> Iterator[str]:
        """Temporarily register the index as a table, since Spark only reads bucketing metadata from the catalog."""
        table = f"digest_index_{uuid.uuid4().hex}"
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")


def find_exact_duplicates(
    documents: DataFrame, index: DigestIndex, loads: int = 2
) -> DataFrame:
    """Add documents to ``index`` and return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per row.

    Among duplicates, a previously indexed document is kept, or else the one with the smallest id. Documents are
    indexed in ``loads`` ascending id ranges, each committed separately, so an interrupted run is safe to retry.
    Duplicate rows count towards the group size and get the same result. Rows with a null id cannot be indexed: they
    are always kept and never cause another row to be dropped.
    """
    digests = materialize(
        select_id_and_text(documents).select(
            "doc_id", text_digest("text").alias("digest")
        ),
        "digests",
    )
    min_id, max_id = digests.agg(F.min("doc_id"), F.max("doc_id")).first()
    if min_id is not None:
        boundaries = sorted(
            {
                min_id + (max_id + 1 - min_id) * load // loads
                for load in range(loads + 1)
            }
        )
        for start, stop in pairwise(boundaries):
            index.add(digests.filter(col("doc_id").between(start, stop - 1)))
    is_kept = isnull("doc_id") | col("doc_id").eqNullSafe(col("keep_id"))
    return index.resolve(digests).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )
