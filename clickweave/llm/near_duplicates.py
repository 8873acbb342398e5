"""Near-duplicate clustering using locality-sensitive hashing (LSH) over SetSketch registers.

1. Link documents with identical shingle sets, and pass one representative of each set to the next step.
2. Assign documents that match on a band of registers to the same bucket.
3. Compare each document with one other: the most frequent leader of its buckets. This links and labels most of a
   cluster of any size with one comparison per member.
4. Compare the remaining pairs that share a bucket but have different labels. Small buckets generate these pairs with
   a self-join, while documents in large buckets go through an exact filter.

Each comparison estimates similarity from the two sketches by likelihood, then verifies it on the full shingle sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    mode,
    nullif,
    octet_length,
    struct,
    substring,
    xxhash64,
)

from clickweave.llm.crowds import find_large_bucket_pairs
from clickweave.llm.documents import select_id_and_text
from clickweave.llm.groups import broadcast_if_small, join_summaries, summarize_groups
from clickweave.llm.links import SimilarityRule, confirmed_links, sketch_texts
from clickweave.operators.components import connected_components, find_tree_roots
from clickweave.operators.lookups import null_safe_join
from clickweave.sources.scratch import materialize


def find_near_duplicates(
    documents: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    small_bucket_limit: int = 32,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and that document is marked as kept. Words are
    split on ASCII whitespace, ASCII letters are lowercased, and shingles are compared by 64-bit hashes. Texts without
    words are never linked. Neither are rows with a null id, which are kept with a null component. Duplicate rows get
    the same result. ``small_bucket_limit`` only controls how the work in step 4 is split.
    """
    texts = select_id_and_text(documents)
    sketches = materialize(sketch_texts(texts, rule), "sketches")
    linkable = sketches.filter(isnotnull("doc_id") & (col("n_shingles") > 0))

    exact_links = materialize(_link_identical_sets(linkable), "twins")
    distinct = linkable.join(
        broadcast_if_small(exact_links.select(col("a").alias("doc_id"))),
        "doc_id",
        "left_anti",
    )
    postings = materialize(_find_shared_buckets(distinct, rule), "buckets")
    clusters = materialize(_assign_candidate_clusters(postings), "families")
    candidates = materialize(
        _with_texts_and_sketches(clusters, texts, linkable), "involved"
    )

    non_leaders = clusters.filter(col("doc_id") != col("family"))
    leader_pairs = non_leaders.select(
        col("doc_id").alias("a"), col("family").alias("b"), "family"
    )
    labels = find_tree_roots(confirmed_links(leader_pairs, candidates, rule)).toDF(
        "doc_id", "label"
    )
    cross_links = confirmed_links(
        _generate_candidate_pairs(
            postings, candidates, labels, rule, small_bucket_limit
        ),
        candidates,
        rule,
    )

    components = connected_components(
        exact_links.union(labels).union(cross_links)
    ).toDF("doc_id", "component_id")
    result = sketches.select("doc_id", "n_shingles").join(components, "doc_id", "left")
    result = result.withColumn("component_id", coalesce("component_id", "doc_id"))
    return result.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def _link_identical_sets(sketches: DataFrame) -> DataFrame:
    """Link each document to the lowest ``doc_id`` with an identical shingle set, excluding self-links."""
    df = sketches.select("doc_id", "digest")
    min_id = F.min("doc_id").alias("b")
    group_size = count("*").alias("members")
    duplicates = join_summaries(
        df,
        summarize_groups(df, "digest", min_id, group_size, having="members > 1"),
        "digest",
    )
    return duplicates.select(col("doc_id").alias("a"), "b").filter(col("a") != col("b"))


def _find_shared_buckets(sketches: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and the bucket size (``members``) for LSH buckets with more than one member."""
    width = rule.band_registers
    bands = [
        xxhash64(lit(band), substring("registers", band * width + 1, width))
        for band in range(rule.bands)
    ]
    postings = sketches.select("doc_id", explode(array(*bands)).alias("bucket"))
    buckets = summarize_groups(
        postings, "bucket", count("*").alias("members"), having="members > 1"
    )
    return join_summaries(postings, buckets, "bucket")


def _assign_candidate_clusters(postings: DataFrame) -> DataFrame:
    """Set each document's ``family`` to its most frequent bucket leader other than itself, or to its own id if none.

    A bucket's leader is the member with the largest total bucket size, which favors a cluster's most representative
    text. A leader always ranks above the other members of its bucket, so leader links cannot form a cycle.
    """
    weighted = postings.withColumn(
        "weight", F.sum("members").over(Window.partitionBy("doc_id"))
    )
    leaders = summarize_groups(
        weighted, "bucket", F.max(struct("weight", "doc_id"))["doc_id"].alias("leader")
    )
    most_frequent_leader = mode(nullif("leader", "doc_id"), deterministic=True)
    with_leaders = join_summaries(postings, leaders, "bucket")
    return with_leaders.groupBy("doc_id").agg(
        coalesce(most_frequent_leader, "doc_id").alias("family")
    )


def _with_texts_and_sketches(
    clusters: DataFrame, texts: DataFrame, sketches: DataFrame
) -> DataFrame:
    ids = broadcast_if_small(clusters.select("doc_id"))
    for df in (sketches.drop("digest"), texts):
        clusters = clusters.join(
            df.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "doc_id"
        )
    return clusters.withColumn("n_bytes", octet_length("text").cast("long"))


def _generate_candidate_pairs(
    postings: DataFrame,
    candidates: DataFrame,
    labels: DataFrame,
    rule: SimilarityRule,
    small_bucket_limit: int,
) -> DataFrame:
    """Return distinct candidate pairs from shared buckets that could merge two differently labelled components."""
    labelled = materialize(_with_component_labels(postings, labels), "labelled")
    is_small_bucket = col("members") <= small_bucket_limit

    large = labelled.filter(~is_small_bucket)
    buckets = summarize_groups(
        large,
        "bucket",
        (F.min("label") < F.max("label")).alias("is_mixed"),
        having="is_mixed",
    )
    large_bucket_docs = (
        join_summaries(large, buckets, "bucket").select("doc_id", "label").distinct()
    )
    large_bucket_docs = materialize(
        large_bucket_docs.withColumn("in_crowd", lit(True)), "crowd"
    )
    large_pairs = find_large_bucket_pairs(
        large_bucket_docs.join(candidates.select("doc_id", "text"), "doc_id"), rule
    )

    small = labelled.filter(is_small_bucket).join(
        large_bucket_docs.drop("label"), "doc_id", "left"
    )
    left, right = (
        small.select("bucket", struct("doc_id", "label", "in_crowd").alias(side))
        for side in "ab"
    )
    needs_comparison = (col("a.label") < col("b.label")) & (
        isnull("a.in_crowd") | isnull("b.in_crowd")
    )
    small_pairs = (
        left.join(right, "bucket")
        .filter(needs_comparison)
        .select("a.doc_id", "b.doc_id")
        .toDF("a", "b")
    )

    pairs = (
        small_pairs.union(large_pairs)
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
    return null_safe_join(
        pairs, candidates.select(col("doc_id").alias("a"), "family"), ["a"]
    )


def _with_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "doc_id", "left").withColumn(
        "label", coalesce("label", "doc_id")
    )
