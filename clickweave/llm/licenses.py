"""License detection by diagonal voting.

Each document's word k-grams are joined to the templates' k-grams by hash. A hit votes for its diagonal, defined as
its position in the document minus its position in the template. A verbatim passage puts all its votes on one
diagonal, while insertions and deletions shift later votes to a nearby one. Nearby diagonals are therefore merged
into bands, and each band's span is verified. Only the hits are shuffled.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    from_json,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from clickweave.llm.documents import select_id_and_text
from clickweave.llm.license_templates import TEMPLATES, Template
from clickweave.sources.scratch import materialize

MAX_TEMPLATE_WORDS = 1_000_000
"""Limit on the total size of the templates, since they are broadcast."""

# Matches digits, a-z and all non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES, k: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and an array of ``matches``, sorted by all their fields, for each row.

    A match has zero-based word offsets ``start`` and ``end`` (exclusive), the ``template`` index, its ``label``, and
    a ``score``: the number of words matched in order, divided by the length of the template or passage, whichever is
    longer. Matches of different templates may overlap. A null or empty text has no words and no matches. Duplicate
    rows are scanned independently, and a null ``doc_id`` is passed through.
    """
    tokenized = [
        re.findall(_WORD_PATTERN, template.text.translate(_LOWER_CASE))
        for template in templates
    ]
    if (
        k < 1
        or not tokenized
        or not all(tokenized)
        or sum(map(len, tokenized)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"k must be positive, and the templates need words, at most {MAX_TEMPLATE_WORDS} in all"
        )
    rules = _create_literal_df(
        documents.sparkSession,
        [
            (
                template_id,
                template.label,
                len(words),
                min(k, len(words)),
                template.min_score,
                template.slack,
            )
            for template_id, (template, words) in enumerate(zip(templates, tokenized))
        ],
        "template int, label string, length int, width int, min_score double, slack int",
    )

    hits = materialize(
        _find_ngram_hits(select_id_and_text(documents), tokenized, k), "license-hits"
    )
    spans = _verify_bands(
        _merge_diagonals(hits.join(broadcast(rules), "template"), rules.columns)
    )
    match = struct("start", "end", "template", "label", "score")
    matches = spans.groupBy("row").agg(sort_array(collect_list(match)).alias("matches"))
    scanned = (
        hits.select("row", "doc_id", "n_words")
        .dropDuplicates(["row"])
        .join(matches, "row", "left")
    )
    return scanned.select(
        "doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


def _find_ngram_hits(
    texts: DataFrame, tokenized_templates: list[list[str]], k: int
) -> DataFrame:
    """Find word k-grams shared by a text and a template. A template shorter than ``k`` words is a single n-gram.

    Rows for each text's first position are kept even without a hit, to avoid a second scan of the input.
    """
    ngrams = [
        (template_id, position, words[position : position + k])
        for template_id, words in enumerate(tokenized_templates)
        for position in range(max(len(words) - k + 1, 1))
    ]
    index = _create_literal_df(
        texts.sparkSession,
        ngrams,
        "template int, template_place int, run array<string>",
    )
    index = broadcast(index.withColumn("hash", xxhash64("run")))

    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized = texts.select(
        "doc_id", regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words")
    )
    tokenized = tokenized.withColumns(
        {"row": monotonically_increasing_id(), "n_words": size("words")}
    )
    shifted = [
        F.slice("words", offset + 1, col("n_words")).alias(f"word_{offset}")
        for offset in range(k)
    ]
    doc_columns = ["row", "doc_id", col("n_words").cast("long")]
    windows = tokenized.select(
        *doc_columns, posexplode_outer(arrays_zip(*shifted)).alias("place", "window")
    )

    window_words = [col("window")[f"word_{offset}"] for offset in range(k)]
    hashes = [
        xxhash64(*window_words[:width])
        for width in sorted({len(ngram) for _, _, ngram in ngrams})
    ]
    joined = windows.withColumn("hash", explode(array(*hashes))).join(
        index, "hash", "left"
    )
    hits = joined.filter(isnotnull("template") | (coalesce("place", lit(0)) == 0))
    is_match = isnotnull("run") & (
        F.slice(array(*window_words), 1, array_size("run")) == col("run")
    )
    return hits.select(
        *doc_columns,
        "place",
        "template_place",
        when(is_match, col("template")).alias("template"),
    )


def _merge_diagonals(hits: DataFrame, rule_columns: list[str]) -> DataFrame:
    """Merge nearby diagonals into bands, keeping those with enough ``votes`` to possibly reach ``min_score``."""
    diagonal = (col("place") - col("template_place")).alias("diagonal")
    votes = collect_set(struct("place", "template_place")).alias("votes")
    diagonals = (
        hits.repartition("row").groupBy("row", *rule_columns, diagonal).agg(votes)
    )

    window = Window.partitionBy("row", "template").orderBy("diagonal")
    is_band_start = col("diagonal") - lag("diagonal").over(window) > col("slack")
    banded = diagonals.withColumn("opens", is_band_start).withColumn(
        "band", count_if("opens").over(window)
    )
    bands = banded.groupBy("row", *rule_columns, "band").agg(
        flatten(collect_list("votes")).alias("votes")
    )
    return bands.filter(
        size("votes") * col("width") >= col("min_score") * col("length")
    )


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Score each band by the words matched in both text and template order, and keep those reaching ``min_score``."""
    width = col("width")

    def make_state(end: Column, template_end: Column, matched_words: Column) -> Column:
        return struct(
            end.alias("end"),
            template_end.alias("template_end"),
            matched_words.alias("words"),
        )

    def merge_vote(acc: Column, vote: Column) -> Column:
        end = vote["place"] + width
        template_end = vote["template_place"] + width
        new_words = least(width, end - acc["end"], template_end - acc["template_end"])
        return when(
            new_words > 0, make_state(end, template_end, acc["words"] + new_words)
        ).otherwise(acc)

    initial_state = make_state(lit(0), lit(0), lit(0))
    aligned = bands.withColumn(
        "walk", aggregate(sort_array("votes"), initial_state, merge_vote)
    )
    start = array_min("votes.place")
    end = col("walk.end")
    score = col("walk.words") / greatest("length", end - start)
    return aligned.withColumns({"start": start, "end": end, "score": score}).filter(
        col("score") >= col("min_score")
    )


def _create_literal_df(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame whose rows are embedded in the query plan as a single JSON literal."""
    struct_type = StructType.fromDDL(schema)
    rows_json = lit(json.dumps([dict(zip(struct_type.names, row)) for row in rows]))
    return spark.range(1, numPartitions=1).select(
        inline(from_json(rows_json, ArrayType(struct_type)))
    )
