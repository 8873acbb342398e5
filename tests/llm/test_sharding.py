"""Tests for sharding against a reference longest-processing-time (LPT) implementation."""

import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import col, length, lit, md5, nullif

from clickweave.llm import jobs
from clickweave.llm.sharding import ShardLoadHeap, assign_shards, write_shards
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sample_rows, write_documents


def _reference_shard_loads(sizes, num_shards):
    loads = [0] * num_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def test_batched_placement_matches_sequential_lpt_loads():
    rng = random.Random(1)
    for num_shards in (1, 2, 7, 24):
        histogram = Counter(
            {rng.randrange(1, 500): rng.choice([1, 2, 30, 400]) for _ in range(40)}
            | {9999: 1}
        )
        heap = ShardLoadHeap(num_shards)
        loads = [0] * num_shards
        for size in sorted(histogram, reverse=True):
            for shard, count in heap.place(size, histogram[size]).items():
                loads[shard] += size * count
        assert loads == _reference_shard_loads(histogram.elements(), num_shards)


def test_shards_have_lpt_loads_colocated_groups_and_contiguous_slots(
    spark, tmp_path, medium_dir
):
    rows = [
        *sample_rows(medium_dir),
        *((5000 + i, "one of many copies") for i in range(500)),
    ]
    rows += [(6000 + i, f"{i:09}") for i in range(500)]
    texts_by_id, group_sizes = dict(rows), Counter()
    loads = [0] * 24
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    assignments = jobs.balanced_shards(spark, write_documents(tmp_path, rows)).collect()
    for row in assignments:
        text = texts_by_id[row.doc_id].encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(text) + 8,
            zlib.crc32(text),
            "bytes",
            None,
        )
        group_sizes[text] += row.size
        loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[text].add(row.shard)
    assert sorted(row.doc_id for row in assignments) == sorted(texts_by_id)
    assert loads == _reference_shard_loads(group_sizes.values(), 24)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_each_edge_case_row_is_assigned_a_unique_slot(spark, tmp_path):
    assignments_df = jobs.balanced_shards(
        spark, write_documents(tmp_path, EDGE_CASE_ROWS)
    )
    expected_sizes = [
        (doc_id, len((text or "").encode()) + 8) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(assignments_df.select("doc_id", "size"), expected_sizes)
    assert len(set(to_sorted_rows(assignments_df.select("shard", "slot")))) == len(
        EDGE_CASE_ROWS
    )
    assert (
        len(
            set(
                to_sorted_rows(
                    assignments_df.filter("size = 8").select("shard", "text_crc32")
                )
            )
        )
        == 1
    )


def test_assignment_with_custom_group_and_size_is_independent_of_row_order(spark):
    rows = [(i, None if i % 5 == 0 else str(i % 30)) for i in range(90)]
    group_col = col("text")
    size_col = nullif(col("doc_id") % 4, lit(3))
    forward_df, reversed_df = (
        assign_shards(documents(spark, input_rows), 3, group_col, size_col)
        for input_rows in (rows, rows[::-1])
    )
    assert to_sorted_rows(forward_df) == to_sorted_rows(reversed_df)
    assert {row.size for row in forward_df.collect()} == {
        1,
        2,
    } and forward_df.count() == 90


def test_write_shards_preserves_all_rows_and_columns(spark, tmp_path):
    input_df = documents(spark, EDGE_CASE_ROWS)
    written_df = write_shards(input_df, str(tmp_path), 2, md5("text"), length("text"))
    assert_rows_equal(written_df.select("document.*"), to_sorted_rows(input_df))
    assert_rows_equal(
        written_df.groupBy("shard").count(), [(0, 1), (1, len(EDGE_CASE_ROWS) - 1)]
    )
