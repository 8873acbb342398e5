"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020).

Each token is masked in turn and predicted from its left and right context. The summed log-probability is high for text
that resembles the corpus, low for gibberish, and highest for purely repetitive text. Text is split into words on ASCII
whitespace, with A-Z lowercased. Rare words share tokens and split a token's probability in proportion to their
smoothed counts, as in a class-based model (Brown et al., 1992). This requires keeping a count for every word.

The network is trained on all documents by parameter averaging: each task trains a replica on its own partition, and
the replicas are averaged in a shuffle. Only the network, whose size is fixed by its shape, is collected to the driver.
The word counts grow with the corpus, so they stay in a table and are joined to each document's words.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    exp,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from clickweave.llm.batches import map_texts, group_text_batches, slice_text_batches
from clickweave.llm.documents import select_id_and_text
from clickweave.llm.hashing import hash_words
from clickweave.llm.window_network import ForwardPass, NetworkShape, initial_weights
from clickweave.sources.scratch import materialize

_BATCH_TOKENS = 4096
_WEIGHT_BLOCKS = 256
_BLOCK_SCHEMA = "block long, tokens long, weights array<float>"
_PREDICTED_SCHEMA = "doc_id long, n_tokens long, log_likelihood double, word array<long>, times array<long>"
# Additive smoothing for words that share a token, so that unseen words get a nonzero probability.
_SMOOTHING = 0.5


@dataclass(frozen=True)
class Network:
    """A window network and its vocabulary."""

    shape: NetworkShape
    words: np.ndarray
    """Hashes of the words that have a dedicated token, most frequent first."""
    weights: np.ndarray


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A token prediction network and the word counts used to split the probability of shared tokens."""

    network: Network
    word_counts: DataFrame
    """``word`` (hashed) and ``count`` for every word in the corpus. Valid only while its scratch directory exists."""
    divisors: np.ndarray
    """Per-token normalizer: the summed smoothed counts of a shared token's words plus one unseen word, otherwise 1."""


def train_masked_model(
    documents: DataFrame,
    shape: NetworkShape = NetworkShape(),
    step_ratios: Sequence[int] = (1, 3, 12),
    epochs: int = 1,
    learning_rate: float = 0.05,
    seed: int = 0,
) -> MaskedLanguageModel:
    """Count the words in the corpus, then train on each document once per epoch.

    The most frequent words get three quarters of the vocabulary, and all others are hashed into the rest. Each epoch
    splits the documents into steps in proportion to ``step_ratios`` and averages the weights after each step. Small
    steps come first, while the replicas still diverge quickly. A corpus with no words gives a uniform distribution.
    """
    texts = select_id_and_text(documents)
    model = _build_unigram_model(texts, shape, seed)
    network = model.network
    for epoch in range(epochs):
        bucket = pmod(xxhash64("doc_id", lit(seed + epoch)), lit(sum(step_ratios)))
        for start, end in pairwise(accumulate(step_ratios, initial=0)):
            network = _train_step(
                texts.where(bucket.between(start, end - 1)),
                network,
                learning_rate,
                seed,
            )
    return dataclasses.replace(model, network=network)


def score_documents(documents: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` (summed, in nats) and ``pseudo_perplexity`` for each row.

    Text with no tokens has a log-likelihood of 0 and a null perplexity. A null ``doc_id`` is preserved.
    """
    predicted = _predict_tokens(
        select_id_and_text(documents), model.network, model.divisors
    )
    # doc_id may be null or duplicated, so add a surrogate key and materialize it to keep it stable.
    predicted = materialize(
        predicted.withColumn("row", monotonically_increasing_id()), "predicted"
    )
    doc_words = predicted.select("row", inline(arrays_zip("word", "times"))).join(
        model.word_counts, "word", "left"
    )
    log_count = log(coalesce("count", lit(0)) + _SMOOTHING)
    row_totals = doc_words.groupBy("row").agg(
        F.sum(col("times") * log_count).alias("log_counts")
    )

    log_likelihood = (col("log_likelihood") + coalesce("log_counts", lit(0.0))).alias(
        "log_likelihood"
    )
    scored = predicted.join(row_totals, "row", "left").select(
        "doc_id", "n_tokens", log_likelihood
    )
    return scored.withColumn(
        "pseudo_perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
    )


def _predict_tokens(
    texts: DataFrame, network: Network, divisors: np.ndarray
) -> DataFrame:
    """Return each text's log-likelihood without the rare-word count terms, plus its rare words and frequencies."""

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        log_divisors = np.log(divisors)
        for batch in slice_text_batches(batches):
            tokens = _TokenBuffer(batch["text"], network)
            sums = np.zeros(len(batch))
            for indices in _iter_batches(np.arange(len(tokens.owners))):
                scores = (
                    tokens.predict(indices, network.weights).log_probabilities()
                    - log_divisors[tokens.at(indices)]
                )
                sums += np.bincount(tokens.owners[indices], scores, len(batch))
            words, frequencies = tokens.sharing_words()
            columns = {
                "n_tokens": tokens.counts,
                "log_likelihood": sums,
                "word": words,
                "times": frequencies,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    return map_texts(texts, predict_partition, _PREDICTED_SCHEMA)


class _TokenBuffer:
    """The concatenated tokens of a batch of texts, padded so that no context window spans two texts."""

    def __init__(self, texts: pa.Array, network: Network) -> None:
        self._shape = shape = network.shape
        hashes, offsets = hash_words(texts)
        self.counts = np.diff(offsets)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self._places = np.arange(len(hashes)) + (self.owners + 1) * shape.reach
        self._line = np.full(
            len(hashes) + (len(texts) + 1) * shape.reach, shape.vocabulary
        )
        vocab_ids = pd.Index(network.words).get_indexer(hashes)
        self._hashes = hashes
        self._is_sharing = vocab_ids < 0
        self._line[self._places] = np.where(
            self._is_sharing, _hash_to_shared_token(hashes, shape), vocab_ids
        )

    def sharing_words(self) -> tuple[pa.Array, pa.Array]:
        """Return each text's distinct words that map to shared tokens, and their frequencies in that text."""
        codes, words = pd.factorize(self._hashes[self._is_sharing].view(np.int64))
        pair_keys, frequencies = np.unique(
            self.owners[self._is_sharing] * len(words) + codes, return_counts=True
        )
        text_indices, codes = np.divmod(pair_keys, len(words))
        offsets = pa.array(
            np.searchsorted(text_indices, np.arange(len(self.counts) + 1)), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, words[codes]
        ), pa.ListArray.from_arrays(offsets, frequencies)

    def at(self, indices: np.ndarray) -> np.ndarray:
        return self._line[self._places[indices]]

    def predict(self, indices: np.ndarray, weights: np.ndarray) -> ForwardPass:
        positions = self._places[indices]
        radius = self._shape.reach
        window_offsets = np.array([*range(-radius, 0), *range(1, radius + 1)])
        return ForwardPass(
            self._shape,
            weights,
            self._line.take(positions[:, None] + window_offsets),
            self.at(indices),
        )


def _hash_to_shared_token(hashes: np.ndarray, shape: NetworkShape) -> np.ndarray:
    return shape.vocabulary - 1 - hashes.view(np.int64) % (shape.vocabulary // 4)


def _iter_batches(indices: np.ndarray) -> Iterator[np.ndarray]:
    return (
        indices[start : start + _BATCH_TOKENS]
        for start in range(0, len(indices), _BATCH_TOKENS)
    )


def _build_unigram_model(
    texts: DataFrame, shape: NetworkShape, seed: int
) -> MaskedLanguageModel:
    """Build the initial, untrained model from corpus word frequencies."""
    num_buckets = shape.vocabulary // 4
    partial_counts = map_texts(
        texts.select("text"), _count_words, "word long, count long"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    top_words, top_counts = _collect_numpy_columns(
        _get_most_frequent_words(word_counts, shape.vocabulary - num_buckets)
    )
    bucket_stats = word_counts.groupBy(pmod("word", lit(num_buckets))).agg(
        F.sum("count"), count("*")
    )
    buckets, bucket_counts, bucket_sizes = _collect_numpy_columns(bucket_stats)

    def sum_by_token(
        bucket_totals: np.ndarray, top_word_values: np.ndarray
    ) -> np.ndarray:
        sums = np.bincount(
            _hash_to_shared_token(buckets, shape), bucket_totals, shape.vocabulary
        )
        sums -= np.bincount(
            _hash_to_shared_token(top_words, shape), top_word_values, shape.vocabulary
        )
        sums[: len(top_words)] = top_word_values
        return sums

    token_counts = sum_by_token(bucket_counts, top_counts)
    n_words = sum_by_token(bucket_sizes, np.ones(len(top_words)))
    divisors = token_counts + _SMOOTHING * (n_words + 1)
    divisors[: shape.vocabulary - num_buckets] = 1
    network = Network(
        shape, top_words.view(np.uint64), initial_weights(shape, token_counts, seed)
    )
    return MaskedLanguageModel(network, word_counts, divisors)


def _get_most_frequent_words(word_counts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` words. A cutoff from the count histogram saves each task from emitting its own top ``k``."""
    counts, n_words = _collect_numpy_columns(
        word_counts.groupBy("count").agg(count("word")).orderBy(desc("count")).limit(k)
    )
    min_count = max(counts[n_words.cumsum() >= k].tolist(), default=0)
    return (
        word_counts.where(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(k)
    )


def _collect_numpy_columns(small_df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in small_df.toArrow().columns]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in group_text_batches(batches, megabytes=16):
        hashes = [hash_words(batch["text"])[0] for batch in group]
        words, counts = np.unique(np.concatenate(hashes), return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "count": counts})


def _train_step(
    texts: DataFrame, network: Network, learning_rate: float, seed: int
) -> Network:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run AdaGrad over a partition's tokens and yield the updated weights in blocks."""
        weights = network.weights.copy()
        squared_grad_sum = np.full_like(network.weights, 10.0)
        rng, n_tokens = np.random.default_rng(seed), 0
        for batch in slice_text_batches(batches):
            tokens = _TokenBuffer(batch["text"], network)
            for indices in _iter_batches(rng.permutation(len(tokens.owners))):
                gradient = tokens.predict(indices, weights).gradient()
                squared_grad_sum += gradient * gradient
                weights -= learning_rate * gradient / np.sqrt(squared_grad_sum)
                n_tokens += len(indices)
        if n_tokens:
            blocks = np.array_split(weights, _WEIGHT_BLOCKS)
            yield pa.record_batch(
                {
                    "block": range(len(blocks)),
                    "tokens": [n_tokens] * len(blocks),
                    "weights": blocks,
                }
            )

    replicas = map_texts(texts.select("text"), train_partition, _BLOCK_SCHEMA)
    averaged = (
        replicas.repartition("block")
        .mapInArrow(_average_blocks, _BLOCK_SCHEMA)
        .toArrow()
        .sort_by("block")
    )
    if not len(averaged):
        return network
    return dataclasses.replace(
        network, weights=averaged["weights"].combine_chunks().flatten().to_numpy()
    )


def _average_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average each block across replicas, weighted by token count. Only running sums are kept in memory."""
    sums, totals = {}, {}
    for batch in batches:
        for block, n_tokens, weights in zip(
            batch["block"].to_pylist(), batch["tokens"].to_pylist(), batch["weights"]
        ):
            sums[block] = sums.get(
                block, 0
            ) + n_tokens * weights.values.to_numpy().astype(np.float64)
            totals[block] = totals.get(block, 0) + n_tokens
    if sums:
        means = [(sums[block] / totals[block]).astype(np.float32) for block in sums]
        yield pa.record_batch(
            {"block": list(sums), "tokens": list(totals.values()), "weights": means}
        )
