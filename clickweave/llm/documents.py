"""Helpers for reading the documents table and applying deduplication results to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count, isnotnull, lit

from clickweave.functions.columns import as_column
from clickweave.llm.groups import broadcast_if_small
from clickweave.sources.inputs import input_path
from clickweave.sources.scratch import materialize


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the ``documents`` table in ``data_dir``."""
    return spark.read.parquet(input_path(data_dir, "documents"))


def empty_if_null(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(as_column(text), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls replaced by empty strings."""
    return documents.select(
        col("doc_id").cast("long"), empty_if_null("text").alias("text")
    )


def filter_kept_documents(documents: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Filter documents by ``dedup_results`` (``doc_id``, ``kept``; one row per input row), preserving all columns.

    Kept documents are deduplicated by ``doc_id``, and rows with a null id are always retained. Only ids with rows to
    drop are joined to the documents.
    """
    by_id = dedup_results.filter(isnotnull("doc_id")).groupBy("doc_id")
    by_id = by_id.agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
    affected_ids = materialize(
        by_id.filter(~col("kept") | (col("rows") > 1)), "losing-ids"
    )

    unaffected = documents.join(
        broadcast_if_small(affected_ids.select("doc_id")), "doc_id", "left_anti"
    )
    duplicates = documents.join(
        broadcast_if_small(affected_ids.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return unaffected.unionByName(duplicates.dropDuplicates(["doc_id"])).to(
        documents.schema.toNullable()
    )
