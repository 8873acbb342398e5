"""Tests for exact deduplication, within a single run and incrementally across runs."""

from pathlib import Path

import pyarrow.parquet as pq

from clickweave.definitions import get_sql_definition
from clickweave.llm import jobs
from clickweave.llm.digest_index import DigestIndex, find_exact_duplicates
from tests.comparing import assert_matches_sql, assert_rows_equal, executed_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents, uses_python_workers


def test_duplicate_groups_match_sql_definition(spark, medium_dir):
    assert_matches_sql(
        jobs.exact_duplicate_groups(spark, medium_dir),
        get_sql_definition("exact_duplicate_groups"),
        medium_dir,
    )


def test_handles_edge_cases_and_normalizes_whitespace(spark, tmp_path):
    extra_rows = [
        (6, "A\trepeated \r\nrow"),
        (7, "A row without an id"),
        (8, " word"),
        (9, "Word"),
        (10, " "),
    ]
    groups = find_exact_duplicates(
        documents(spark, [*EDGE_CASE_ROWS, *extra_rows]),
        DigestIndex.open(spark, str(tmp_path)),
        loads=3,
    )
    expected = [
        *((doc_id, doc_id, 1, True) for doc_id in (4, 8, 9, -(2**63), 2**63 - 1)),
        *[(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, True)],
        *[(3, 3, 2, True), (10, 3, 2, False)],
        *[(5, 5, 3, True), (5, 5, 3, True), (6, 5, 3, False)],
        *[(7, 7, 2, True), (None, 7, 2, True)],
    ]
    assert_rows_equal(groups.drop("digest"), expected)


def test_indexed_documents_take_precedence_and_reruns_are_idempotent(spark, tmp_path):
    path = f"{tmp_path}/the index's folder"
    find_exact_duplicates(
        documents(spark, [(10, "old"), (11, "older")]),
        DigestIndex.open(spark, path, buckets=3),
    )
    old_files = set(Path(path).glob("*.parquet"))

    index = DigestIndex.open(spark, path, buckets=5)
    for _ in range(2):
        groups = find_exact_duplicates(
            documents(spark, [(1, "old"), (2, "new"), (3, "new")]), index
        )
        assert_rows_equal(
            groups.select("doc_id", "keep_id", "kept"),
            [(1, 10, False), (2, 2, True), (3, 2, False)],
        )
    assert_rows_equal(index.entries().select("keep_id"), [(2,), (10,), (11,)])
    assert (
        index.buckets == 3
        and old_files
        and old_files < set(Path(path).glob("*.parquet"))
    )


def test_index_is_sorted_and_uses_bucketed_sort_merge_join_without_python_workers(
    spark, tmp_path
):
    docs = documents(spark, ((doc_id, str(doc_id % 150)) for doc_id in range(200)))
    index = DigestIndex.open(spark, str(tmp_path), buckets=3)
    groups = find_exact_duplicates(docs, index)
    for plan in map(executed_plan, (groups, index.new_entries(groups))):
        index_side = plan.rpartition("+- FileScan parquet spark_catalog")[0].rpartition(
            "Sort ["
        )[2]
        assert "SortMergeJoin" in plan and "Bucketed: true" in plan
        assert "Exchange" not in index_side and not uses_python_workers(plan)
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist() for file in tmp_path.glob("*.parquet")
    ]
    assert len(digests_per_file) == 6 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
