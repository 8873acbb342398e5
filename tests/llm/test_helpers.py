"""Tests for hashing, array expressions and skewed group handling."""

import bisect
import operator
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    nullif,
    spark_partition_id,
    transform,
)

from clickweave.llm import groups
from clickweave.llm.arrays import count_below, prefix_scan
from clickweave.llm.batches import slice_text_batches
from clickweave.llm.documents import filter_kept_documents
from clickweave.llm.hashing import shingle_sets, hash_words
from clickweave.sources.tables import small_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents

TEXTS = st.lists(
    st.text("aAbé\x00\N{NO-BREAK SPACE} \t\n\x0b\x1c", max_size=40),
    min_size=1,
    max_size=6,
)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(["sliced off", *texts])[1:])
    words = [text.encode().lower().split() for text in texts]
    assert offsets.tolist() == list(accumulate(map(len, words), initial=0))
    pairs = set(zip(sum(words, []), hashes.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.tolist()))


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_count_matches_distinct_word_ngrams(texts, width):
    for text, shingles in zip(texts, shingle_sets(pa.array(texts), width), strict=True):
        words = text.encode().lower().split()
        ngrams = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        assert len(shingles) == (len(ngrams) if words else 0)


def test_batch_slices_preserve_rows_and_limit_text_size():
    batch = pa.record_batch({"text": ["", "x" * (3 << 20), *["y" * 300_000] * 9, ""]})
    slices = list(slice_text_batches([batch, batch[:0]]))
    assert pa.concat_batches(slices) == batch and max(map(len, slices)) <= 5


def test_prefix_scan_and_binary_search_across_array_lengths(spark):
    arrays = [
        [value // 2 for value in range(length)]
        for length in (0, 1, 2, 3, 7, 8, 255, 256, 257, 1023, 1024)
    ]
    targets = [-1, 0, 1, 3, 127, 128, 511, 512]
    values = col("values")
    actual = small_table(
        spark, [(numbers,) for numbers in arrays], "values array<int>"
    ).select(
        prefix_scan(values, operator.add),
        transform(lit(targets), lambda target: count_below(values, target)),
    )
    expected = [
        (
            list(accumulate(numbers, initial=0)),
            [bisect.bisect_left(numbers, target) for target in targets],
        )
        for numbers in arrays
    ]
    assert_rows_equal(actual, expected)


def test_skewed_group_is_spread_across_partitions_without_aqe(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(6000).select(
        col("id").alias("doc_id"), greatest("id", lit(2999)).alias("key")
    )
    joined = groups.join_summaries(
        df, groups.summarize_groups(df, "key", count("*").alias("size")), "key"
    )
    assert_rows_equal(joined.groupBy("size").count(), [(1, 3000), (3000, 3000)])
    assert (
        joined.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1500
    )


@pytest.mark.parametrize(
    "most_salted, salts", [(65_536, [(157, 1), (2, 200)]), (20, [(7, 1), (1, 200)])]
)
def test_salt_count_scales_with_group_size_and_salted_groups_are_capped(
    spark, monkeypatch, most_salted, salts
):
    monkeypatch.setattr(groups, "MAX_SALTED_GROUPS", most_salted)
    df = spark.range(30_000).selectExpr("id AS doc_id", "least(id DIV 100, 200) AS key")
    summaries = groups.summarize_groups(df, "key", count("*").alias("size"))
    assert_rows_equal(summaries.groupBy("_salts").count(), salts)
    joined = groups.join_summaries(df, summaries, "key")
    assert_rows_equal(joined.groupBy("size").count(), [(100, 20_000), (10_000, 10_000)])


def test_row_numbers_are_contiguous_within_each_group(spark):
    df = spark.range(5000).select(
        nullif(col("id") % 4000, lit(0)).alias("id"), (col("id") < 3).alias("key")
    )
    numbered = groups.with_group_row_number(df, "key", "id", "number").select(
        "key", "number"
    )
    assert_rows_equal(
        numbered,
        [
            (key, number)
            for key, size in ((True, 3), (False, 4997))
            for number in range(size)
        ],
    )


@pytest.mark.parametrize("broadcast_limit", [-1, 100])
def test_filter_kept_documents_with_and_without_broadcast(
    spark, configure, monkeypatch, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(groups, "MAX_BROADCAST_IDS", broadcast_limit)
    docs = documents(
        spark,
        [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "c"), (None, "d"), (None, "e")],
    )
    filtered_docs = filter_kept_documents(
        docs, docs.select("doc_id", (col("text") != "c").alias("kept"))
    )
    assert filtered_docs.dtypes == docs.dtypes
    assert_rows_equal(
        filtered_docs.select("doc_id", "text"),
        [(1, "a"), (2, "b"), (None, "d"), (None, "e")],
    )
