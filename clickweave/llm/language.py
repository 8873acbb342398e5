"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of a language or a document. Each document is assigned the
language whose profile has the smallest out-of-place distance to its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    desc,
    isnotnull,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from clickweave.llm.batches import map_texts, slice_text_batches
from clickweave.llm.documents import empty_if_null

UNDETERMINED = "und"

MAX_LANGUAGES = 2000
"""Limit on the number of profiles, since all of them are sent to every task."""

# An n-gram of up to three characters is packed into one integer, with 21 bits per code point.
_CODE_POINT_BITS = 21
_BLOCK = 1 << 19
_LETTER = regex.compile(r"\p{L}")
_IRREGULAR_SEPARATOR = regex.compile(r"[^\p{L}\p{M}]{2,}|[^\p{L}\p{M} ]")


@dataclass(frozen=True)
class LanguageProfiles:
    """The rank of each n-gram in each language. Holds at most ``len(languages) * length`` n-grams."""

    languages: tuple[str, ...]
    grams: np.ndarray
    """The n-grams of all profiles, sorted."""
    ranks: np.ndarray
    """Rank matrix with one row per n-gram and one column per language; -1 where the profile lacks the n-gram."""
    length: int

    @classmethod
    def from_rankings(
        cls, rankings: Mapping[str, Sequence[int]], length: int
    ) -> LanguageProfiles:
        """Build profiles from each language's n-grams, given in descending order of frequency."""
        ngrams = np.array(sorted(set().union(*rankings.values())), np.int64)
        ranks = np.full((len(ngrams), len(rankings)), -1, np.int32)
        for column, ranking in enumerate(rankings.values()):
            ranks[np.searchsorted(ngrams, ranking), column] = np.arange(len(ranking))
        return cls(tuple(rankings), ngrams, ranks, length)

    def classify(self, text: str, doc_profile_length: int) -> tuple[str, float]:
        """Return the nearest language and its score, computed as 1 - distance / maximum possible distance."""
        if not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        ngrams, counts = count_grams(text)
        profile = ngrams[
            np.argsort(-counts, kind="stable")[: min(doc_profile_length, self.length)]
        ]
        indices = np.searchsorted(self.grams, profile) % len(self.grams)
        ranks = self.ranks[indices]
        is_ranked = (self.grams[indices] == profile)[:, None] & (ranks >= 0)
        distances = np.where(
            is_ranked, np.abs(ranks - np.arange(len(profile))[:, None]), self.length
        ).sum(axis=0)
        nearest = int(distances.argmin())
        return self.languages[nearest], 1 - int(distances[nearest]) / (
            len(profile) * self.length
        )


def learn_profiles(
    labelled: DataFrame, length: int = 1000, documents_per_language: int = 10_000
) -> LanguageProfiles:
    """Learn the ``length`` most frequent n-grams of each ``lang`` from ``text``.

    Languages with more than ``documents_per_language`` documents are downsampled to roughly that many by a hash of
    ``doc_id``. Rows with a null language or no letters contribute no n-grams. Frequency ties are broken by n-gram
    length, then by code points. Raises ``ValueError`` if ``lang`` has more than ``MAX_LANGUAGES`` distinct values.
    """
    labelled = labelled.filter(isnotnull("lang"))
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not doc_counts:
        return LanguageProfiles.from_rankings({}, length)
    doc_count = create_map(
        *(lit(value) for entry in doc_counts.items() for value in entry)
    )[col("lang")]
    sample = labelled.filter(
        pmod(xxhash64("doc_id"), doc_count) < documents_per_language
    )

    texts = sample.select("lang", empty_if_null("text").alias("text"))
    partial_counts = map_texts(
        texts, _count_by_language, "lang string, gram long, count long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    top_ngrams = totals.withColumn("rank", rank).filter(col("rank") <= length).collect()

    rankings: dict[str, list[int]] = {}
    for row in sorted(
        top_ngrams, key=lambda row: (-doc_counts[row.lang], row.lang, row.rank)
    ):
        rankings.setdefault(row.lang, []).append(row.gram)
    return LanguageProfiles.from_rankings(rankings, length)


def detect_language(
    text: Column | str, profiles: LanguageProfiles, doc_profile_length: int = 300
) -> Column:
    """Return a struct of ``lang`` and ``score``, based on the top ``doc_profile_length`` n-grams of the full text.

    The score is 1 for identical rankings and 0 if the language profile contains none of the n-grams. The result is
    ``und`` with score 0 if the text is null or has no letters, or if there are no profiles. Ties go to the language
    with more labelled documents, then to the first by name.
    """

    def classify(texts: pa.Array) -> pa.Array:
        predictions = [
            profiles.classify(text.as_py(), doc_profile_length) for text in texts
        ]
        return pa.array(
            predictions, pa.struct([("lang", pa.string()), ("score", pa.float64())])
        )

    return arrow_udf(classify, "lang string, score double")(empty_if_null(text))


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted character n-grams (n = 1 to 3) and their counts. Words are lowercased and space-padded."""
    words = _IRREGULAR_SEPARATOR.sub(" ", f" {text.lower()} ")
    blocks = [
        _count_block(words[start : start + _BLOCK + 2])
        for start in range(0, len(words), _BLOCK)
    ]
    if len(blocks) == 1:
        return blocks[0]
    ngrams, counts = map(np.concatenate, zip(*blocks))
    ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return ngrams, np.bincount(inverse_indices, counts).astype(np.int64)


def _count_block(words: str) -> tuple[np.ndarray, np.ndarray]:
    chars = np.frombuffer(words.encode("utf-32-le"), np.uint32).astype(np.int64)
    bigrams = chars[:-1] << _CODE_POINT_BITS | chars[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | chars[2:]
    chars = chars[:_BLOCK]
    return np.unique(
        np.concatenate((chars[chars != ord(" ")], bigrams[:_BLOCK], trigrams)),
        return_counts=True,
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, megabytes=4):
        for language in batch["lang"].unique():
            ngrams, counts = count_grams(
                " ".join(
                    batch["text"].filter(pc.equal(batch["lang"], language)).to_pylist()
                )
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "count": counts,
                }
            )
