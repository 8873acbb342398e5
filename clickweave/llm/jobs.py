"""Jobs that each apply one operator to the full ``documents`` table and return one row per document or piece."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
    sort_array,
    transform,
    unhex,
)

from clickweave.llm.bpe import decode_documents, encode_documents, read_ranks
from clickweave.llm.digest_index import DigestIndex, find_exact_duplicates
from clickweave.llm.documents import empty_if_null, read_documents
from clickweave.llm.fingerprints import fingerprint_to_hex, compute_fingerprint
from clickweave.llm.language import detect_language, learn_profiles
from clickweave.llm.license_templates import MAIN_NAMES
from clickweave.llm.licenses import scan_licenses
from clickweave.llm.links import SimilarityRule
from clickweave.llm.near_duplicates import find_near_duplicates
from clickweave.llm.packing import pack_documents
from clickweave.llm.personal_data import detect_personal_data
from clickweave.llm.pseudo_likelihood import score_documents, train_masked_model
from clickweave.llm.recognizers import MAIN_RECOGNIZERS
from clickweave.llm.sharding import assign_shards
from clickweave.sources.scratch import output_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SEPARATOR_ID = 1
_RECORD_HEADER_BYTES = 8


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the labels to measure accuracy."""
    documents = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    language = detect_language("text", learn_profiles(documents.filter(~is_held_out)))
    predictions = documents.select(
        "doc_id", is_held_out.alias("held_out"), language.alias("language")
    )
    return predictions.select(
        "doc_id", "held_out", col("language.lang").alias("lang_pred"), "language.score"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report its token count with digests of the ids and the decoded bytes."""
    ranks = read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    return decode_documents(
        encode_documents(read_documents(spark, data_dir), ranks), ranks
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, and return each piece's position and a checksum of its token ids."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(
        read_documents(spark, data_dir), tokenizer_path, SEPARATOR_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on the documents, and score each document by pseudo-likelihood."""
    documents = read_documents(spark, data_dir)
    return score_documents(documents, train_masked_model(documents))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at 80% Jaccard similarity of word bigrams, marking the lowest id as kept."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityRule(shingle_words=2)
    )


def exact_duplicate_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find exact duplicates, ignoring whitespace differences, including those of documents indexed by earlier runs."""
    index = DigestIndex.open(spark, output_path(spark, output_dir, "digest_index"))
    groups = find_exact_duplicates(read_documents(spark, data_dir), index)
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label documents with the licenses they name or quote. The base columns cover only ``MAIN_NAMES``."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    scanned = scanned.withColumn(
        "base", F.filter("matches", lambda match: match["template"] < len(MAIN_NAMES))
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join(sort_array(array_distinct("matches.label")), ",").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document. The counts and the digest cover only ``MAIN_RECOGNIZERS``."""
    kinds = [recognizer.kind for recognizer in MAIN_RECOGNIZERS]
    detections = read_documents(spark, data_dir).select(
        "doc_id", detect_personal_data("text").alias("found")
    )
    return detections.select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(_format_spans(_filter_spans_by_kind(*kinds)), 256).alias("base_sha256"),
        _format_spans(col("found")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating identical texts."""
    text = empty_if_null("text")
    key = unhex(sha2(text, 256))
    size = octet_length(text) + _RECORD_HEADER_BYTES
    assigned = assign_shards(
        read_documents(spark, data_dir),
        shards,
        key,
        size,
        crc32(text).alias("text_crc32"),
    )
    # Byte-balanced shards are replanned from scratch when the shard count changes, so grown_shard is always null.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint per document that is robust to small edits but more sensitive to reordered passages."""
    return read_documents(spark, data_dir).select(
        "doc_id", fingerprint_to_hex(compute_fingerprint("text")).alias("fingerprint")
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("found", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
