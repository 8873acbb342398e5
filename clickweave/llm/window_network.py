"""A small neural network that predicts a token from its left and right context.

The context embeddings are concatenated and fed through one hidden layer. The output is a two-level hierarchical
softmax (token class, then member of that class), so its cost grows with the square root of the vocabulary size. Each
batch is sorted by class, so the rows of a class are contiguous and need a single matrix multiplication.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Clip logits to this magnitude so that their exponentials neither overflow nor all underflow to zero.
_MAX_SCORE = 60


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. Token ``t`` is member ``t // classes`` of class ``t % classes``."""

    reach: int = 2
    """Number of context tokens on each side of the target."""
    embedding: int = 12
    hidden: int = 32
    classes: int = 64
    members: int = 64

    @property
    def vocabulary(self) -> int:
        """Vocabulary size. Also used as the padding token id for context positions outside the text."""
        return self.classes * self.members

    @property
    def layer_shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.vocabulary + 1, self.embedding),
            (2 * self.reach * self.embedding, self.hidden + 1),
            (self.hidden + 1, self.classes),
            (self.classes, self.hidden + 1, self.members),
        ]


class _Layers(NamedTuple):
    """Per-layer views of a flat vector. The last hidden unit is fixed at 1, so its weights act as output biases."""

    embeddings: np.ndarray
    hidden: np.ndarray
    classes: np.ndarray
    members: np.ndarray

    @classmethod
    def of(cls, shape: NetworkShape, flat_params: np.ndarray) -> _Layers:
        parts = np.split(
            flat_params,
            np.cumsum([math.prod(layer_shape) for layer_shape in shape.layer_shapes]),
        )
        return cls(
            *(
                part.reshape(layer_shape)
                for part, layer_shape in zip(parts, shape.layer_shapes)
            )
        )


def initial_weights(
    shape: NetworkShape, token_counts: np.ndarray, seed: int
) -> np.ndarray:
    """Initialise the weights so that the network predicts the smoothed unigram distribution."""
    weights = np.zeros(sum(map(math.prod, shape.layer_shapes)), np.float32)
    layers = _Layers.of(shape, weights)
    rng = np.random.default_rng(seed)
    layers.embeddings[:] = rng.normal(0, 0.3, layers.embeddings.shape)
    layers.hidden[:] = rng.normal(0, len(layers.hidden) ** -0.5, layers.hidden.shape)
    counts = token_counts.reshape(shape.members, shape.classes).T + 0.5
    layers.classes[-1] = np.log(counts.sum(axis=1) / counts.sum())
    layers.members[:, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
    return weights


class ForwardPass:
    """A forward pass over one batch. ``contexts`` has one row of context tokens for each of the ``targets``."""

    def __init__(
        self,
        shape: NetworkShape,
        weights: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
    ) -> None:
        self._shape = shape
        self._weights = weights
        self._layers = _Layers.of(shape, weights)
        self._order = np.argsort(
            (targets % shape.classes).astype(np.uint16), kind="stable"
        )
        self._contexts = contexts.take(self._order, axis=0)
        member_ids, class_ids = np.divmod(targets[self._order], shape.classes)
        bounds = np.searchsorted(class_ids, np.arange(shape.classes + 1)).tolist()
        self._class_rows = [slice(*pair) for pair in pairwise(bounds)]

        self._inputs = self._layers.embeddings.take(self._contexts, axis=0).reshape(
            len(targets), -1
        )
        self._hidden = self._inputs @ self._layers.hidden
        self._hidden.clip(-1, 1, out=self._hidden)
        self._hidden[:, -1] = 1
        self._classes = _Softmax(self._hidden @ self._layers.classes, class_ids)
        self._members = _Softmax(
            self._by_class(self._hidden, self._layers.members), member_ids
        )

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log-probability of each target given its context."""
        log_probs = np.empty(len(self._order))
        log_probs[self._order] = (
            self._classes.log_chances() + self._members.log_chances()
        )
        return log_probs

    def gradient(self) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood. Call only once: it overwrites cached state."""
        flat_grads = np.empty_like(self._weights)
        grads = _Layers.of(self._shape, flat_grads)
        layers = self._layers
        class_errors = self._classes.errors()
        member_errors = self._members.errors()
        np.dot(self._hidden.T, class_errors, out=grads.classes)
        for class_slice, member_grad in zip(self._class_rows, grads.members):
            np.dot(
                self._hidden[class_slice].T, member_errors[class_slice], out=member_grad
            )

        hidden_errors = class_errors @ layers.classes.T
        hidden_errors += self._by_class(member_errors, layers.members.swapaxes(1, 2))
        hidden_errors *= np.abs(self._hidden) < 1
        np.dot(self._inputs.T, hidden_errors, out=grads.hidden)

        input_errors = (layers.hidden @ hidden_errors.T).reshape(
            2 * self._shape.reach, self._shape.embedding, -1
        )
        context_tokens = self._contexts.T.ravel()
        for dim, errors in enumerate(input_errors.swapaxes(0, 1)):
            grads.embeddings[:, dim] = np.bincount(
                context_tokens, errors.ravel(), len(grads.embeddings)
            )
        return flat_grads

    def _by_class(self, rows: np.ndarray, matrices: np.ndarray) -> np.ndarray:
        products = np.empty((len(rows), matrices.shape[2]), rows.dtype)
        for class_slice, matrix in zip(self._class_rows, matrices):
            np.dot(rows[class_slice], matrix, out=products[class_slice])
        return products


class _Softmax:
    """Row-wise softmax that overwrites ``logits`` in place. ``labels`` holds the target column of each row."""

    def __init__(self, logits: np.ndarray, labels: np.ndarray) -> None:
        self._right = np.arange(0, logits.size, logits.shape[1]) + labels
        self._right_scores = logits.clip(-_MAX_SCORE, _MAX_SCORE, out=logits).take(
            self._right
        )
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds @ np.ones(logits.shape[1], logits.dtype)

    def log_chances(self) -> np.ndarray:
        return self._right_scores - np.log(self._totals)

    def errors(self) -> np.ndarray:
        self._odds *= (1 / self._totals)[:, None]
        self._odds.ravel()[self._right] -= 1
        return self._odds
