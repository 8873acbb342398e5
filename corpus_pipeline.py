"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages except the last
preserve the input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, inline, length, struct, when

from clickweave.functions.columns import named
from clickweave.llm.digest_index import DigestIndex, find_exact_duplicates
from clickweave.llm.documents import filter_kept_documents, read_documents
from clickweave.llm.jobs import SEPARATOR_ID, TOKENIZER_FILE
from clickweave.llm.language import detect_language, learn_profiles
from clickweave.llm.near_duplicates import find_near_duplicates
from clickweave.llm.packing import pack_documents
from clickweave.llm.personal_data import detect_personal_data, redact_spans
from clickweave.sources.scratch import output_path, scratch_folder
from clickweave.sources.tables import write_table

MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language profiles on the labelled documents and drop documents that match no profile.

    Documents whose text is null or has no letters are also dropped. A label is not required to pass the filter. If
    no document is labelled, there are no profiles to score against, so every text containing a letter is kept.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(detect_language("text", profiles)["score"] >= MIN_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id. Rows with a null id are kept."""
    index = DigestIndex.open(spark, scratch_folder(spark, "digest-index"))
    return filter_kept_documents(docs, find_exact_duplicates(docs, index))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near duplicates (Jaccard >= 0.8 on five-word shingles).

    Rows with a null id or no words are kept. Identical rows are deduplicated.
    """
    return filter_kept_documents(docs, find_near_duplicates(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` where the text changes. No rows are dropped."""
    row = struct(*map(named, docs.columns))
    with_redacted = docs.select(
        row.alias("row"),
        redact_spans("text", detect_personal_data("text")).alias("clean"),
    )
    redacted_row = col("row").withField("text", col("clean"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", length("clean").cast(docs.schema["n_chars"].dataType)
        )
    is_changed = col("clean") != col("row.text")
    return with_redacted.select(
        inline(array(when(is_changed, redacted_row).otherwise(col("row"))))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences. Each segment includes its token ids and their checksum."""
    segments = pack_documents(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), SEPARATOR_ID
    )
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written to Parquet and read by the next."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(
            stage(spark, docs, sf_dir), output_path(spark, output_dir, name)
        )
    return docs
